-- Episodes of each actor's steps in (ts, step_id) order; a done step closes its episode.
WITH steps AS (
    SELECT * FROM grid_steps QUALIFY row_number() OVER (PARTITION BY step_id ORDER BY step_id) = 1
),
numbered AS (
    SELECT step_id, actor_id, done, ts,
           CAST(1 + coalesce(sum(CAST(done AS INT)) OVER (PARTITION BY actor_id ORDER BY ts, step_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INT) AS episode_no
    FROM steps
)
SELECT step_id, actor_id, episode_no,
       CAST(row_number() OVER (PARTITION BY actor_id, episode_no ORDER BY ts, step_id) AS INT) AS step_no, done
FROM numbered
