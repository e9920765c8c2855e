-- Length, best step count, return and completion of every episode of the frame log.
WITH frames AS (
    SELECT * FROM pole_frames QUALIFY row_number() OVER (PARTITION BY frame_id ORDER BY frame_id) = 1
),
numbered AS (
    SELECT *, CAST(1 + coalesce(sum(CAST(done AS INT)) OVER (PARTITION BY actor_id ORDER BY ts, frame_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INT) AS episode_no
    FROM frames
)
SELECT min(run_name) AS run_name, actor_id, episode_no, count(*) AS frames, max(step_count) AS max_step_count,
       sum(reward) AS total_reward, arg_max(done, (ts, frame_id)) AS completed
FROM numbered GROUP BY actor_id, episode_no
