-- Per actor: first batch whose trailing best passes 475, and frames and finished episodes up to it.
WITH frames AS (
    SELECT * FROM pole_frames QUALIFY row_number() OVER (PARTITION BY frame_id ORDER BY frame_id) = 1
),
per_batch AS (
    SELECT actor_id, batch_no, min(run_name) AS run_name, max(step_count) AS best,
           count(*) AS n_frames, count(*) FILTER (WHERE done) AS n_done
    FROM frames GROUP BY actor_id, batch_no
),
curve AS (
    SELECT *, max(best) OVER (PARTITION BY actor_id ORDER BY batch_no
                              RANGE BETWEEN 999 PRECEDING AND CURRENT ROW) AS best_steps
    FROM per_batch
),
target AS (
    SELECT actor_id, min(run_name) AS run_name, min(batch_no) FILTER (WHERE best_steps > 475) AS target_batch
    FROM curve GROUP BY actor_id
)
SELECT t.run_name, t.actor_id, t.target_batch,
       CAST(sum(c.n_frames) AS BIGINT) AS frames, CAST(sum(c.n_done) AS BIGINT) AS episodes
FROM target t JOIN curve c ON c.actor_id = t.actor_id
WHERE t.target_batch IS NULL OR c.batch_no <= t.target_batch
GROUP BY t.run_name, t.actor_id, t.target_batch
