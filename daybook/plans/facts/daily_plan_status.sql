-- Each day against the plan version that applied on it.
SELECT day.person_id, day.date, day.weekday, version.session AS planned_session,
       version.is_training IS TRUE AS is_planned_training,
       if(is_planned_training,
          if(day.has_sets, 'done', if(day.date < (SELECT today FROM run_clock), 'skipped', 'planned')),
          if(day.has_sets, 'extra', 'rest')) AS plan_status
FROM calendar_spine AS day
LEFT JOIN staged_plan AS version
       ON (version.person_id, version.weekday) = (day.person_id, day.weekday)
      AND day.date BETWEEN version.valid_from::DATE AND version.valid_to::DATE - 1
