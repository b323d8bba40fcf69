-- The places on gym-log lines where a weight with a decimal comma is read as two sets.
WITH found AS (
    SELECT person_id, file, date, field_number, lower(field_name) AS exercise,
           regexp_extract_all(regexp_replace(regexp_replace(field_value, '[\s\v\x{85}\pZ]+', ' ', 'g'),
                                             '(?i)(x ?\d+ ?,) ?', '\1 ', 'g'),
                              '(?i)(?:^|, )(\d+,\d\d?) ?(?:kg ?)?x ?\d', 1) AS weights
    FROM note_inline_fields
    WHERE folder = 'Workouts'
)
SELECT * EXCLUDE (weights), len(weights)::INTEGER AS sets, weights[1] AS first_weight
FROM found
WHERE len(weights) > 0
