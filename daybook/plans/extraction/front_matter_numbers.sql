-- Each front-matter value under the three ways of reading a number.
WITH cast_values AS (
    SELECT *,
           if(regexp_full_match(entry_value, '[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?'),
              try_cast(replace(entry_value, ',', '.') AS DOUBLE), NULL) AS any_number
    FROM note_front_matter
)
SELECT person_id, note_path, entry_key, entry_value,
       if(isfinite(any_number), any_number, NULL) AS local_number,
       if(contains(entry_value, ','), NULL, local_number) AS plain_number,
       try_cast(array_to_string(regexp_extract_all(entry_value, '\d'), '') AS INTEGER) AS grouped_count
FROM cast_values
