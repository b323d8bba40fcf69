-- The days up to today on which each source has something for a person.
SELECT * FROM (
    SELECT person_id, date, 'checkins' AS source FROM staged_checkins
    UNION SELECT person_id, date, 'sets' FROM staged_sets
    UNION SELECT person_id, date, 'health' FROM staged_health
    UNION SELECT person_id, date, 'food' FROM food_import
)
WHERE date <= (SELECT today FROM run_clock)
