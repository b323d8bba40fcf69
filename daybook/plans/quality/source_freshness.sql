-- The logged days and the silences of each known person's sources.
WITH gaps AS (
    SELECT *, ifnull(date - lag(date) OVER (PARTITION BY person_id, source ORDER BY date) - 1, 0) AS gap
    FROM source_days
)
SELECT person_id, source, count(date) AS logged_days, min(date) AS first_date, max(date) AS last_date,
       ((SELECT today FROM run_clock) - max(date))::INTEGER AS days_since, max(gap)::INTEGER AS longest_gap_days
FROM (SELECT person_id, unnest(['checkins', 'sets', 'health', 'food']) AS source FROM people)
LEFT JOIN gaps USING (person_id, source)
GROUP BY person_id, source
