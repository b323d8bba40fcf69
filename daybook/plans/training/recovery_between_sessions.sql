-- Each session after a lift's first, with the rest, food, training and sleep since the previous one.
WITH followed AS (
    SELECT *, lag(date) OVER (PARTITION BY person_id, exercise ORDER BY date) AS previous_date
    FROM exercise_sessions
)
SELECT s.person_id, s.exercise, s.date, s.previous_date, s.est_1rm_change_kg, s.total_reps_change,
       count(*) FILTER (d.date < s.date AND d.plan_status IN ('rest', 'skipped')) AS rest_days,
       count(d.kcal) FILTER (d.date < s.date) AS food_days,
       count(*) FILTER (d.date < s.date AND d.food_status = 'under') AS under_days,
       count(*) FILTER (d.date < s.date AND d.hit_protein) AS protein_hit_days,
       sum(d.volume_kg) FILTER (d.date < s.date) AS gap_volume_kg,
       sum(d.cardio_min) FILTER (d.date < s.date) AS gap_cardio_min,
       avg(d.sleep_h) FILTER (d.date > s.previous_date) AS mean_sleep_h
FROM followed s
JOIN daily_facts d ON d.person_id = s.person_id AND d.date BETWEEN s.previous_date AND s.date
GROUP BY ALL
HAVING bool_or(d.date = s.date)
