-- Each exercise name with everything that chains of single edits lead to, by comparing all pairs.
WITH RECURSIVE names AS (
    SELECT exercise, count(*) AS set_rows, regexp_extract_all(exercise, '(?s).') AS letters
    FROM staged_sets
    GROUP BY exercise
), edits AS (
    SELECT longer.exercise AS one, shorter.exercise AS other
    FROM names AS longer
    JOIN names AS shorter ON len(longer.letters) - len(shorter.letters) IN (0, 1) AND len(shorter.letters) >= 4
    WHERE list_bool_or([
        longer.letters[:i - 1] || longer.letters[i + 1:]
            IN (shorter.letters, shorter.letters[:i - 1] || shorter.letters[i + 1:])
        FOR i IN range(1, len(longer.letters) + 1)
    ])
), reached(exercise, member) AS (
    SELECT exercise, exercise FROM names
    UNION
    SELECT exercise, if(member = one, other, one) FROM reached JOIN edits ON member IN (one, other)
)
SELECT own.exercise, own.set_rows, first(member ORDER BY fellow.set_rows DESC, member) AS usual_name,
       count(*) AS group_names
FROM reached
JOIN names AS own USING (exercise)
JOIN names AS fellow ON fellow.exercise = member
GROUP BY ALL
