-- Chains of sleep stages less than 30 minutes apart, by a sweep over their starts and ends.
WITH stages AS (
    SELECT DISTINCT sample_id, person_id, start_ts, end_ts
    FROM wearable_samples
    WHERE sample_type = 'sleep' AND end_ts > start_ts AND ifnull(sample_label, '') NOT IN ('In Bed', 'Awake')
), moments AS (
    SELECT person_id, moment, sum(step) AS step, count(*) FILTER (step = 1) AS starts
    FROM (SELECT person_id, unnest([start_ts, end_ts]) AS moment, unnest([1, -1]) AS step FROM stages)
    GROUP BY ALL
), swept AS (
    SELECT *, sum(step) OVER in_order - step AS open_before,
           epoch_us(moment) - epoch_us(lag(moment) OVER in_order) AS micros_since
    FROM moments
    WINDOW in_order AS (PARTITION BY person_id ORDER BY moment)
), numbered AS (
    SELECT *, count(*) FILTER (open_before = 0 AND micros_since >= 1800000000)
                  OVER (PARTITION BY person_id ORDER BY moment) AS episode
    FROM swept
)
SELECT person_id, min(moment) AS episode_start, max(moment) AS episode_end, max(moment)::DATE AS date,
       sum(starts)::BIGINT AS samples, sum(micros_since) FILTER (open_before > 0) / 6e7 AS asleep_min
FROM numbered
GROUP BY person_id, episode
