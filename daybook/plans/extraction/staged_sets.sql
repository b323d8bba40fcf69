-- The comma-separated sets of each gym-log line.
WITH pieces AS (
    SELECT *, generate_subscripts(string_split(field_value, ','), 1) AS piece_number,
           regexp_replace(unnest(string_split(field_value, ',')),
                          '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS set_text
    FROM note_inline_fields
    WHERE folder = 'Workouts'
), tokens AS (
    SELECT *, regexp_extract(regexp_replace(set_text, '[\s\v\x{85}\pZ]+', ' ', 'g'),
                             '(?i)^(?:(\d+|\d+\.\d+) ?(?:kg ?)?x ?)?(\d+)$', ['weight', 'count']) AS parsed
    FROM pieces
    WHERE set_text != ''
)
SELECT person_id, file, date, field_number, lower(field_name) AS exercise,
       row_number() OVER (PARTITION BY person_id, file, field_number ORDER BY piece_number)::INTEGER AS set_number,
       if(try_cast(parsed.count AS INTEGER) IS NULL, NULL, try_cast(parsed.weight AS DOUBLE)) AS weight_kg,
       try_cast(parsed.count AS INTEGER) AS reps,
       set_text
FROM tokens
