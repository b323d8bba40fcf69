-- The readings at least 7 above the median of at least 7 readings in the 28 days before.
SELECT person_id, date, resting_hr, median(resting_hr) OVER recent AS baseline_hr,
       count(*) OVER recent AS baseline_days, sleep_h, energy, plan_status
FROM daily_facts
WHERE resting_hr BETWEEN 30 AND 120
WINDOW recent AS (
    PARTITION BY person_id ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY baseline_days >= 7 AND resting_hr >= baseline_hr + 7
