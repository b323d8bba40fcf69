-- The front-matter values of the dated notes; a note without any has one row of nulls.
SELECT note.person_id, note.folder, note.file, note.date, entry.* EXCLUDE (person_id)
FROM dated_notes AS note
LEFT JOIN front_matter_numbers AS entry
       ON entry.person_id = note.person_id AND entry.note_path = note.folder || '/' || note.file
