-- The next morning's gut rating after each food that was eaten on at least five rated days.
WITH rated AS (
    SELECT person_id, date AS entry_date, next_gut, next_gut - avg(next_gut) OVER (PARTITION BY person_id) AS shift
    FROM daily_wellbeing
    WHERE next_gut BETWEEN 1 AND 5
)
SELECT food, count(*) AS days, count(DISTINCT person_id) AS people, avg(next_gut) AS mean_next_gut,
       if(abs(avg(shift)) <= 1e-9, 0, avg(shift)) AS mean_shift
FROM (SELECT DISTINCT person_id, entry_date, food FROM counted_food_entries WHERE food IS NOT NULL)
JOIN rated USING (person_id, entry_date)
GROUP BY food
HAVING count(*) >= 5
