-- Each day's food against the targets that applied on it, compared in exact decimals.
WITH targeted AS (
    SELECT day.person_id, day.date,
           if(day.is_planned_training, version.kcal_training, version.kcal_rest) AS kcal_target,
           if(day.is_planned_training, version.protein_training, version.protein_rest) AS protein_target
    FROM daily_plan_status AS day
    LEFT JOIN staged_goals AS version
           ON version.person_id = day.person_id
          AND day.date BETWEEN version.valid_from::DATE AND version.valid_to::DATE - 1
), eaten AS (
    SELECT *, round(kcal * 100)::HUGEINT AS hundredths, kcal_target::HUGEINT AS target
    FROM targeted
    LEFT JOIN food_import USING (person_id, date)
)
SELECT * EXCLUDE (entries, hundredths, target),
       CASE WHEN hundredths IS NULL THEN 'not_logged'
            WHEN target IS NULL THEN 'no_target'
            WHEN hundredths < 50 * target THEN 'incomplete'
            WHEN hundredths > 110 * target THEN 'over'
            WHEN hundredths < 90 * target THEN 'under'
            ELSE 'on_target' END AS food_status,
       protein_g >= protein_target AS hit_protein
FROM eaten
