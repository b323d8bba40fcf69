-- Each day's ratings and watch figures beside the next morning's ratings.
SELECT day.person_id, day.date, morning.energy, morning.mood, morning.gut,
       ifnull(watch.sleep_h, morning.sleep_h_manual) AS sleep_h,
       CASE WHEN watch.sleep_h IS NOT NULL THEN 'watch'
            WHEN morning.sleep_h_manual IS NOT NULL THEN 'typed' END AS sleep_source,
       watch.resting_hr, watch.steps,
       tomorrow.energy AS next_energy, tomorrow.mood AS next_mood, tomorrow.gut AS next_gut
FROM calendar_spine AS day
LEFT JOIN staged_checkins AS morning USING (person_id, date)
LEFT JOIN staged_health AS watch USING (person_id, date)
LEFT JOIN (SELECT * FROM staged_checkins WHERE date <= (SELECT today FROM run_clock)) AS tomorrow
       ON tomorrow.person_id = day.person_id AND tomorrow.date = day.date + 1
WHERE day.person_id NOT IN (SELECT person_id FROM duplicate_day_notes)
