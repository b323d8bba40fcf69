-- The last entry of each key between a note's two opening '---' lines.
WITH split_notes AS (
    SELECT person_id, note_path, regexp_split_to_array(note_text, '\r\n?|\n') AS lines
    FROM journal_notes
    WHERE starts_with(note_text, '---')
), numbered AS (
    SELECT person_id, note_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM split_notes
), inside AS (
    SELECT *
    FROM numbered
    WHERE line_number > 1
    QUALIFY line_number < min(line_number) FILTER (starts_with(line, '---')) OVER (PARTITION BY person_id, note_path)
), entries AS (
    SELECT person_id, note_path, split_part(line, ':', 1) AS entry_key,
           arg_max(substr(line, strpos(line, ':') + 1), line_number) AS written
    FROM inside
    WHERE regexp_matches(line, '^[A-Za-z0-9_-]+:([ \t]|$)')
    GROUP BY ALL
), readings AS (
    SELECT *,
           regexp_extract(written, '^[\s\v\x{85}\pZ]*("[^"]*"|''[^'']*'')', 1) AS quoted,
           if(quoted = '', regexp_replace(written, '[ \t]#.*', ''), quoted[2:-2]) AS bare,
           regexp_replace(bare, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS trimmed
    FROM entries
)
SELECT person_id, note_path, entry_key,
       if(trimmed = '' OR (quoted = '' AND trimmed IN ('null', '~')), NULL, trimmed) AS entry_value
FROM readings
