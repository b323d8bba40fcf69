-- Steps per day, with the phone's split by whether a watch sample overlaps them.
WITH counted AS (
    SELECT DISTINCT *
    FROM wearable_samples
    WHERE sample_type = 'steps' AND source_name IN ('watch', 'phone') AND sample_value IS NOT NULL AND end_ts >= start_ts
), sorted AS (
    SELECT *, CASE WHEN source_name = 'watch' THEN 'watch'
                   WHEN EXISTS (
                       SELECT 1 FROM counted AS other
                       WHERE other.person_id = one.person_id AND other.source_name = 'watch'
                         AND other.start_ts < one.end_ts AND other.end_ts > one.start_ts
                   ) THEN 'covered'
                   ELSE 'alone' END AS kind
    FROM counted AS one
)
SELECT person_id, end_ts::DATE AS date,
       sum(if(kind = 'watch', sample_value, 0)) AS watch_steps,
       sum(if(kind = 'alone', sample_value, 0)) AS phone_only_steps,
       sum(if(kind = 'covered', sample_value, 0)) AS phone_covered_steps,
       sum(if(kind != 'covered', sample_value, 0)) AS total_steps
FROM sorted
GROUP BY ALL
