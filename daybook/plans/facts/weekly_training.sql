-- Sessions and volume per person and Monday-start week.
SELECT person_id, date - (isodow(date) - 1)::INTEGER AS week_start,
       count_if(plan_status IN ('done', 'skipped'))::BIGINT AS planned_sessions,
       count_if(plan_status = 'done')::BIGINT AS done_sessions,
       count_if(plan_status = 'skipped')::BIGINT AS skipped_sessions,
       count_if(plan_status = 'extra')::BIGINT AS extra_sessions,
       round(avg(CASE plan_status WHEN 'done' THEN 1 WHEN 'skipped' THEN 0 END), 2) AS adherence,
       sum(volume_kg) AS volume_kg
FROM daily_facts
GROUP BY ALL
