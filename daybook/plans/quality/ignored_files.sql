-- The files with a date or a settings note's name that are not read, and why.
WITH unread AS (
    SELECT person_id, note_path FROM journal_notes WHERE note_path NOT IN ('Plan.md', 'Goals.md')
    EXCEPT
    SELECT person_id, folder || '/' || file FROM dated_notes
), taken_apart AS (
    SELECT *, string_split(note_path, '/') AS parts, lower(parts[-1]) IN ('plan.md', 'goals.md') AS is_settings
    FROM unread
)
SELECT person_id, note_path,
       CASE WHEN is_settings THEN 'misplaced_settings'
            WHEN lower(parts[1]) NOT IN ('days', 'workouts', 'health') THEN 'wrong_folder'
            WHEN parts[1] NOT IN ('Days', 'Workouts', 'Health') THEN 'folder_case'
            WHEN len(parts) > 2 THEN 'subfolder'
            WHEN note_path NOT LIKE '%.md' THEN 'wrong_ending'
            WHEN NOT regexp_matches(parts[-1], '^\d{4}-\d\d-\d\d') THEN 'date_not_first'
            ELSE 'impossible_date' END AS reason
FROM taken_apart
WHERE is_settings OR regexp_matches(parts[-1], '\d{4}-\d\d-\d\d')
