-- The people of each starting week who logged in each week since.
WITH weeks AS (
    SELECT *, date - (isodow(date) - 1)::INTEGER AS monday, min(monday) OVER (PARTITION BY person_id) AS cohort_week
    FROM calendar_spine
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS week_offset,
       count(DISTINCT person_id) AS cohort_people,
       count(DISTINCT person_id) FILTER (has_checkin OR has_sets OR has_health OR has_food) AS active_people,
       count(DISTINCT person_id) FILTER (has_checkin) AS checkin_people,
       count(DISTINCT person_id) FILTER (has_sets) AS sets_people,
       count(DISTINCT person_id) FILTER (has_health) AS health_people,
       count(DISTINCT person_id) FILTER (has_food) AS food_people,
       active_people / cohort_people AS retention
FROM weeks
GROUP BY cohort_week, monday
