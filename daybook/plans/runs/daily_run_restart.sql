-- What is stored for each person after one uninterrupted run.
SELECT person_id,
       ifnull(plans.total, 0) AS plan_versions, ifnull(plans.still_open, 0) AS open_plan_versions,
       ifnull(targets.total, 0) AS goals_versions, ifnull(targets.still_open, 0) AS open_goals_versions,
       daily_rows, session_rows, weekly_rows
FROM daily_run
LEFT JOIN (
    SELECT person_id, count(*) AS total, count(*) - count(version_to) AS still_open FROM plan_snapshot GROUP BY ALL
) AS plans USING (person_id)
LEFT JOIN (
    SELECT person_id, count(*) AS total, count(*) - count(version_to) AS still_open FROM goals_snapshot GROUP BY ALL
) AS targets USING (person_id)
