-- What is left on each day of all the volume lifted up to it.
SELECT day.person_id, day.date, ifnull(sum(past.volume_kg) FILTER (past.date = day.date), 0) AS load_kg,
       ifnull(sum(past.volume_kg * pow(41 / 42, day.date - past.date)) / 42, 0) AS fitness,
       ifnull(sum(past.volume_kg * pow(6 / 7, day.date - past.date)) / 7, 0) AS fatigue
FROM calendar_spine AS day
LEFT JOIN daily_strength AS past ON past.person_id = day.person_id AND past.date <= day.date
GROUP BY day.person_id, day.date
