-- Outcome probabilities and mean rewards per observed (state, action, next state), each step once.
WITH steps AS (
    SELECT * FROM grid_steps QUALIFY row_number() OVER (PARTITION BY step_id ORDER BY step_id) = 1
),
counts AS (
    SELECT env_id, state, action, next_state, count(*) AS visits, avg(reward) AS mean_reward
    FROM steps GROUP BY env_id, state, action, next_state
)
SELECT env_id, state, action, next_state, visits,
       visits / sum(visits) OVER (PARTITION BY state, action) AS prob, mean_reward
FROM counts
