-- Each well-formed sample of the watch once, on the day it ended.
SELECT DISTINCT *, end_ts::DATE AS date, (epoch_us(end_ts) - epoch_us(start_ts)) // 60000000 AS whole_minutes,
       synced_at > end_ts::DATE + 1 + TIME '05:30:00' AS is_late
FROM wearable_samples
WHERE source_name = 'watch' AND end_ts >= start_ts
