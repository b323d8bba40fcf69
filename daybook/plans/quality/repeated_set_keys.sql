-- The set numbers that an exercise has more than once on a day.
SELECT person_id, date, exercise, set_number, count(*) AS occurrences,
       count(DISTINCT file) AS files, count(DISTINCT set_text) AS distinct_texts
FROM staged_sets
GROUP BY ALL
HAVING occurrences > 1
