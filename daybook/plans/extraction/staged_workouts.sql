-- The amounts on each workout line of the watch notes.
WITH parts AS (
    SELECT *, generate_subscripts(pieces, 1) AS part_number, lower(trim(unnest(pieces))) AS part
    FROM (
        SELECT *, string_split(regexp_replace(field_value, '[\s\v\x{85}\pZ]+', ' ', 'g'), ', ') AS pieces
        FROM note_inline_fields
        WHERE folder = 'Health'
    )
), amounts AS (
    SELECT *,
           bool_and(regexp_full_match(part, '(\d+([.,]\d+)? ?(min|km|kcal))?'))
               OVER (PARTITION BY person_id, file, field_number) AS readable,
           try_cast(replace(regexp_extract(part, '^[\d.,]+'), ',', '.') AS DOUBLE) AS amount
    FROM parts
)
SELECT person_id, file, date, field_number AS workout_number, lower(field_name) AS workout,
       arg_max(amount, part_number) FILTER (readable AND part LIKE '%min') AS duration_min,
       arg_max(amount, part_number) FILTER (readable AND part LIKE '%km') AS distance_km,
       arg_max(amount, part_number) FILTER (readable AND part LIKE '%kcal') AS kcal,
       field_value AS workout_text
FROM amounts
GROUP BY ALL
