-- The days on which each plan version applied.
WITH plan_versions AS (
    SELECT person_id, version_from, valid_from::DATE AS first_day, valid_to::DATE - 1 AS last_day,
           count(*) FILTER (is_training) AS training_days_per_week
    FROM staged_plan
    GROUP BY ALL
)
SELECT person_id, version_from, training_days_per_week, count(*) AS days,
       count_if(plan_status = 'done')::BIGINT AS done_sessions,
       count_if(plan_status = 'skipped')::BIGINT AS skipped_sessions,
       count_if(plan_status = 'extra')::BIGINT AS extra_sessions,
       avg(CASE plan_status WHEN 'done' THEN 1 WHEN 'skipped' THEN 0 END) AS adherence,
       sum(volume_kg) AS volume_kg
FROM plan_versions
JOIN daily_facts USING (person_id)
WHERE date BETWEEN first_day AND last_day
GROUP BY ALL
