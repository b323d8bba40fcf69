-- The watch's figures per person and day.
SELECT person_id, date, count(*) AS samples,
       round(sum(whole_minutes) FILTER (
           sample_type = 'sleep' AND ifnull(sample_label, '') NOT IN ('In Bed', 'Awake')
       ) / 6) / 10 AS sleep_h,
       round(first(sample_value ORDER BY end_ts DESC, sample_id DESC) FILTER (
           sample_type = 'resting_hr' AND sample_value IS NOT NULL
       ))::BIGINT AS resting_hr,
       round(sum(sample_value::DECIMAL(30, 8)) FILTER (sample_type = 'steps'))::BIGINT AS steps,
       count(*) FILTER (sample_type = 'workout') AS workouts
FROM watch_samples
GROUP BY ALL
