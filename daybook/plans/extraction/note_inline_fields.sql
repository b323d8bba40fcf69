-- The 'name:: value' bullets of each dated note, in order.
WITH matched AS (
    SELECT person_id, folder, file, date,
           regexp_extract_all(note_text, '(?m)^[\s\v\x{85}\pZ]*[-*][\s\v\x{85}\pZ]*([^:\n]+?::.*)$', 1) AS fields
    FROM dated_notes
), numbered AS (
    SELECT * EXCLUDE (fields), generate_subscripts(fields, 1)::INTEGER AS field_number, unnest(fields) AS field
    FROM matched
)
SELECT person_id, folder, file, date, field_number,
       regexp_replace(field, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]*::.*', '', 'g') AS field_name,
       regexp_replace(field, '^[^:]*::[\s\v\x{85}\pZ]*|[\s\v\x{85}\pZ]+$', '', 'g') AS field_value
FROM numbered
