-- The load of the 7 and the 28 days that end on each day.
SELECT day.person_id, day.date,
       ifnull(sum(past.volume_kg) FILTER (past.date > day.date - 7), 0) AS volume_7d,
       ifnull(sum(past.volume_kg), 0) AS volume_28d,
       if(count(*) = 28 AND volume_28d > 0, 4 * volume_7d / volume_28d, NULL) AS volume_ratio,
       ifnull(sum(past.cardio_min) FILTER (past.date > day.date - 7), 0) AS cardio_7d,
       ifnull(sum(past.cardio_min), 0) AS cardio_28d,
       if(count(*) = 28 AND cardio_28d > 0, 4 * cardio_7d / cardio_28d, NULL) AS cardio_ratio
FROM daily_facts AS day
JOIN daily_facts AS past ON past.person_id = day.person_id AND past.date BETWEEN day.date - 27 AND day.date
GROUP BY day.person_id, day.date
