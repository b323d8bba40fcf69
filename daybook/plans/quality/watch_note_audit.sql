-- Each past day of watch samples against the watch notes of that day.
WITH lateness AS (
    SELECT person_id, date, count(*) FILTER (is_late) AS late_samples FROM watch_samples GROUP BY ALL
), compared AS (
    SELECT person_id, date, recorded.steps AS watch_steps, late_samples,
           count(note.file) AS notes, max(note.steps) AS note_steps
    FROM watch_daily_metrics AS recorded
    JOIN lateness USING (person_id, date)
    LEFT JOIN staged_health AS note USING (person_id, date)
    WHERE date < (SELECT today FROM run_clock)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN notes = 0 THEN 'missing'
            WHEN watch_steps IS NOT NULL AND ifnull(10 * note_steps::BIGINT < 9 * watch_steps, true) THEN 'short'
            WHEN late_samples > 0 THEN 'late_samples'
            ELSE 'ok' END AS verdict
FROM compared
