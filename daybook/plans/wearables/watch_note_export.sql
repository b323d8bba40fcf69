-- The text of each day's watch note.
WITH bullets AS (
    SELECT person_id, date,
           string_agg(concat('- ', regexp_replace(ifnull(sample_label, 'Workout'), '[:\r\n]', ' ', 'g'),
                             ':: ', whole_minutes, ' min',
                             ', ' || round(distance_km::DECIMAL(30, 10), 2) || ' km',
                             ', ' || round(kcal::DECIMAL(30, 10)) || ' kcal', chr(10)),
                      '' ORDER BY start_ts, sample_id) AS lines
    FROM watch_samples
    WHERE sample_type = 'workout'
    GROUP BY ALL
)
SELECT person_id, date, concat('Health/', date, '.md') AS note_path,
       concat_ws(chr(10), '---', concat('sleep_h:', ' ' || sleep_h::DECIMAL(18, 1)),
                 concat('resting_hr:', ' ' || resting_hr), concat('steps:', ' ' || steps),
                 '---', ifnull(lines, '')) AS note_text
FROM watch_daily_metrics
LEFT JOIN bullets USING (person_id, date)
