-- The plan and the targets of everyone who has a journal.
SELECT person_id,
       max(entry_value) FILTER (note_path = 'Plan.md' AND entry_key = 'monday') AS monday,
       max(entry_value) FILTER (note_path = 'Plan.md' AND entry_key = 'tuesday') AS tuesday,
       max(entry_value) FILTER (note_path = 'Plan.md' AND entry_key = 'wednesday') AS wednesday,
       max(entry_value) FILTER (note_path = 'Plan.md' AND entry_key = 'thursday') AS thursday,
       max(entry_value) FILTER (note_path = 'Plan.md' AND entry_key = 'friday') AS friday,
       max(entry_value) FILTER (note_path = 'Plan.md' AND entry_key = 'saturday') AS saturday,
       max(entry_value) FILTER (note_path = 'Plan.md' AND entry_key = 'sunday') AS sunday,
       max(entry_value) FILTER (note_path = 'Goals.md' AND entry_key = 'kcal_training') AS kcal_training,
       max(entry_value) FILTER (note_path = 'Goals.md' AND entry_key = 'protein_training') AS protein_training,
       max(entry_value) FILTER (note_path = 'Goals.md' AND entry_key = 'kcal_rest') AS kcal_rest,
       max(entry_value) FILTER (note_path = 'Goals.md' AND entry_key = 'protein_rest') AS protein_rest
FROM journal_notes
LEFT JOIN note_front_matter USING (person_id, note_path)
GROUP BY person_id
