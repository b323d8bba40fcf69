-- The days that differ between the daily table and its rebuild a week later from the merged notes.
WITH merged AS (
    SELECT * FROM note_changes_merge
), stored_plans AS (
    SELECT * EXCLUDE (version_from), version_from AS loaded_at FROM plan_snapshot
), stored_goals AS (
    SELECT * EXCLUDE (version_from), version_from AS loaded_at FROM goals_snapshot
), rebuilt AS (
    WITH run_clock AS (SELECT TIMESTAMP '2026-04-07 06:00:00' AS run_at, DATE '2026-04-07' AS today),
         journal_notes AS (SELECT * FROM merged),
         plan_loads AS (SELECT * FROM stored_plans),
         goal_loads AS (SELECT * FROM stored_goals)
    SELECT * FROM (${daily_facts})
), as_text AS (
    SELECT 'old' AS side, person_id, date, COLUMNS(* EXCLUDE (person_id, date))::VARCHAR FROM daily_facts
    UNION ALL
    SELECT 'new', person_id, date, COLUMNS(* EXCLUDE (person_id, date))::VARCHAR FROM rebuilt
), cells AS (
    SELECT person_id, date, name, max(cell) FILTER (side = 'old') AS earlier, max(cell) FILTER (side = 'new') AS later
    FROM (UNPIVOT as_text ON COLUMNS(* EXCLUDE (side, person_id, date)) INTO NAME name VALUE cell)
    GROUP BY ALL
), compared AS (
    SELECT person_id, date,
           string_agg(name, ',' ORDER BY name) FILTER (
               earlier IS DISTINCT FROM later
               AND (name = 'planned_session'
                    OR ifnull(abs(try_cast(earlier AS DOUBLE) - try_cast(later AS DOUBLE)) > 1e-6, true))
           ) AS differing,
           max(earlier) FILTER (name = 'plan_status') AS old_plan_status,
           max(later) FILTER (name = 'plan_status') AS new_plan_status
    FROM cells
    GROUP BY person_id, date
)
SELECT person_id, date,
       CASE WHEN old_plan_status IS NULL THEN 'added' WHEN new_plan_status IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       if(change = 'changed', differing, NULL) AS changed_columns, old_plan_status, new_plan_status
FROM compared
WHERE differing IS NOT NULL
