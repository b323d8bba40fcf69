-- The next morning's ratings by the day's two statuses, with subtotals.
SELECT ifnull(day.plan_status, 'all') AS plan_status, ifnull(day.food_status, 'all') AS food_status,
       count(*) AS days, count(DISTINCT person_id) AS people,
       count(*) FILTER (next_energy BETWEEN 1 AND 5) AS rated_days,
       avg(next_energy) FILTER (next_energy BETWEEN 1 AND 5) AS mean_next_energy,
       avg(next_mood) FILTER (next_mood BETWEEN 1 AND 5) AS mean_next_mood,
       avg(next_gut) FILTER (next_gut BETWEEN 1 AND 5) AS mean_next_gut
FROM daily_facts AS day
GROUP BY CUBE (day.plan_status, day.food_status)
HAVING count(*) > 0
