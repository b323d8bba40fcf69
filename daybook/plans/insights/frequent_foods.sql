-- The foods with at least a hundredth of a month's named entries.
SELECT date_trunc('month', entry_date)::DATE AS month_start, food, count(*) AS entries,
       sum(count(*)) OVER (PARTITION BY month_start)::BIGINT AS month_entries
FROM counted_food_entries
WHERE food IS NOT NULL
GROUP BY month_start, food
QUALIFY 100 * entries >= month_entries
