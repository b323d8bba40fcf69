-- Every day from a person's first logged one to today.
WITH calendar AS (
    SELECT person_id, min(date) + unnest(range((SELECT today FROM run_clock) - min(date) + 1))::INTEGER AS date
    FROM source_days
    GROUP BY person_id
)
SELECT person_id, date, lower(strftime(date, '%A')) AS weekday,
       count(*) FILTER (source = 'checkins') > 0 AS has_checkin,
       count(*) FILTER (source = 'sets') > 0 AS has_sets,
       count(*) FILTER (source = 'health') > 0 AS has_health,
       count(*) FILTER (source = 'food') > 0 AS has_food
FROM calendar
LEFT JOIN source_days USING (person_id, date)
GROUP BY person_id, date
