-- The done days, grouped by the next skipped day.
SELECT done.person_id, min(done.date) AS first_date, max(done.date) AS last_date, count(*) AS sessions,
       missed.date AS broken_on
FROM (SELECT * FROM daily_plan_status WHERE plan_status = 'done') AS done
ASOF LEFT JOIN (SELECT * FROM daily_plan_status WHERE plan_status = 'skipped') AS missed
       ON missed.person_id = done.person_id AND missed.date > done.date
GROUP BY ALL
