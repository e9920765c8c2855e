-- Best step count over each actor's trailing 1,000 batches, and whether it passes 475.
WITH frames AS (
    SELECT * FROM pole_frames QUALIFY row_number() OVER (PARTITION BY frame_id ORDER BY frame_id) = 1
),
per_batch AS (
    SELECT actor_id, batch_no, min(run_name) AS run_name, max(step_count) AS best
    FROM frames GROUP BY actor_id, batch_no
)
SELECT run_name, actor_id, batch_no,
       CAST(max(best) OVER (PARTITION BY actor_id ORDER BY batch_no RANGE BETWEEN 999 PRECEDING AND CURRENT ROW) AS INT) AS best_steps,
       max(best) OVER (PARTITION BY actor_id ORDER BY batch_no RANGE BETWEEN 999 PRECEDING AND CURRENT ROW) > 475 AS solved
FROM per_batch
