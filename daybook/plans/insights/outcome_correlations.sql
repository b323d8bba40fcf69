-- Pearson's coefficient of each daily figure with each next-morning rating, per person.
WITH figures AS (
    SELECT person_id, date,
           unnest(['kcal', 'protein_g', 'carbs_g', 'fat_g', 'volume_kg', 'cardio_min', 'steps', 'sleep_h']) AS driver,
           unnest([kcal, protein_g, carbs_g, fat_g, ifnull(volume_kg, 0), ifnull(cardio_min, 0), steps, sleep_h]) AS x
    FROM daily_facts
), ratings AS (
    SELECT person_id, date, unnest(['next_energy', 'next_mood', 'next_gut']) AS outcome,
           unnest([next_energy, next_mood, next_gut]) AS y
    FROM daily_facts
)
SELECT person_id, driver, outcome, count(*) AS pairs,
       CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL
            WHEN abs(corr(x, y)) <= 1e-9 THEN 0
            ELSE corr(x, y) END AS correlation
FROM figures
JOIN ratings USING (person_id, date)
WHERE x IS NOT NULL AND y BETWEEN 1 AND 5
GROUP BY ALL
HAVING count(*) >= 10
