-- The heart-rate readings inside each watch workout.
SELECT session.sample_id, session.person_id, session.date, session.sample_label AS workout,
       (epoch_us(session.end_ts) - epoch_us(session.start_ts)) / 6e7 AS duration_min,
       count(pulse.sample_value) AS readings, avg(pulse.sample_value) AS mean_hr, max(pulse.sample_value) AS max_hr
FROM watch_samples AS session
LEFT JOIN watch_samples AS pulse
       ON pulse.person_id = session.person_id AND pulse.sample_type = 'heart_rate'
      AND pulse.end_ts BETWEEN session.start_ts AND session.end_ts
WHERE session.sample_type = 'workout'
GROUP BY ALL
