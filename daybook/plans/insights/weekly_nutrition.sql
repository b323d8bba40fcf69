-- Days by food status, and the means over fully logged days, per person and week.
SELECT person_id, date - (isodow(date) - 1)::INTEGER AS week_start, count(*) AS days, count(kcal) AS logged_days,
       count(*) FILTER (food_status = 'incomplete') AS incomplete_days,
       count(*) FILTER (food_status = 'under') AS under_days,
       count(*) FILTER (food_status = 'on_target') AS on_target_days,
       count(*) FILTER (food_status = 'over') AS over_days,
       count(*) FILTER (hit_protein) AS protein_hit_days,
       avg(kcal) FILTER (judged) AS mean_kcal,
       avg(kcal_target) FILTER (judged) AS mean_kcal_target,
       avg(protein_g) FILTER (judged) AS mean_protein_g
FROM (SELECT *, food_status IN ('under', 'on_target', 'over') AS judged FROM daily_nutrition_status)
GROUP BY ALL
