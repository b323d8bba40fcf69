-- Every offence in the staged tables, with the check that it fails.
SELECT person_id, table_name, column_name, 'error' AS severity FROM range_violations
UNION ALL
SELECT person_id, if(folder = 'Days', 'staged_checkins', 'staged_health'), 'date', 'error' FROM duplicate_day_notes
UNION ALL
SELECT person_id, table_name, if(table_name = 'staged_sets', 'reps', 'duration_min'), 'warn' FROM unparsed_entries
