-- The filled weekdays of each plan version, with the days on which the version applies.
WITH entries AS (
    SELECT person_id, version_from, version_to,
           unnest(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday']) AS weekday,
           lower(trim(unnest([monday, tuesday, wednesday, thursday, friday, saturday, sunday]), ' ')) AS session
    FROM plan_snapshot
)
SELECT person_id, version_from, weekday,
       if(rank() OVER (PARTITION BY person_id ORDER BY version_from) = 1,
          '1900-01-01', strftime(version_from, '%Y-%m-%d')) AS valid_from,
       ifnull(strftime(version_to, '%Y-%m-%d'), '9999-12-31') AS valid_to,
       session,
       NOT list_contains(['rest', 'off', '-'], session) AS is_training
FROM entries
WHERE session IS NOT NULL
