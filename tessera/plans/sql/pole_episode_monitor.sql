-- Final running totals per training run over distinct frames.
WITH frames AS (
    SELECT * FROM pole_frames QUALIFY row_number() OVER (PARTITION BY frame_id ORDER BY frame_id) = 1
)
SELECT run_name, count(*) AS frames, count(*) FILTER (WHERE done) AS episodes_finished,
       max(step_count) AS best_step_count
FROM frames GROUP BY run_name
