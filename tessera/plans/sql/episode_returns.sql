-- Length, return and completion of every episode of the step log.
WITH steps AS (
    SELECT * FROM grid_steps QUALIFY row_number() OVER (PARTITION BY step_id ORDER BY step_id) = 1
),
numbered AS (
    SELECT *, CAST(1 + coalesce(sum(CAST(done AS INT)) OVER (PARTITION BY actor_id ORDER BY ts, step_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INT) AS episode_no
    FROM steps
)
SELECT actor_id, episode_no, arg_min(env_id, (ts, step_id)) AS env_id, count(*) AS steps,
       sum(reward) AS total_reward, arg_max(done, (ts, step_id)) AS completed,
       min(ts) AS start_ts, max(ts) AS end_ts
FROM numbered GROUP BY actor_id, episode_no
