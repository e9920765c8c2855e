-- The 100,000 distinct steps that come last in (ts, step_id) order.
WITH steps AS (
    SELECT * FROM grid_steps QUALIFY row_number() OVER (PARTITION BY step_id ORDER BY step_id) = 1
)
SELECT step_id, actor_id, env_id, ts, state, action, reward, next_state, done
FROM steps ORDER BY ts DESC, step_id DESC LIMIT 100000
