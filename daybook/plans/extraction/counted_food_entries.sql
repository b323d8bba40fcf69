-- Each food entry once, from the day on which its person's account was linked.
SELECT DISTINCT entry.*, nullif(lower(trim(food_name, ' ')), '') AS food
FROM food_entries AS entry
JOIN people USING (person_id)
WHERE entry_date >= food_since
