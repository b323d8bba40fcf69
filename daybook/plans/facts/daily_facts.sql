-- The daily tables side by side.
SELECT person_id, date, weekday, planned_session, is_planned_training, plan_status,
       nutrition.* EXCLUDE (person_id, date),
       lifting.* EXCLUDE (person_id, date),
       energy, mood, gut, sleep_h, resting_hr, steps,
       cardio.* EXCLUDE (person_id, date),
       next_energy, next_mood, next_gut
FROM daily_wellbeing
JOIN daily_plan_status USING (person_id, date)
JOIN daily_nutrition_status AS nutrition USING (person_id, date)
LEFT JOIN daily_strength AS lifting USING (person_id, date)
LEFT JOIN daily_cardio AS cardio USING (person_id, date)
