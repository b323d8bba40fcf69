-- The whole-number targets of each non-empty goals version, with the days on which it applies.
WITH typed AS (
    SELECT person_id, version_from, version_to,
           [kcal_training, protein_training, kcal_rest, protein_rest] AS texts,
           [if(regexp_full_match(written, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
               try_cast(round(try_cast(written AS DOUBLE)) AS INTEGER), NULL) FOR written IN texts] AS targets
    FROM goals_snapshot
)
SELECT person_id, version_from,
       if(rank() OVER (PARTITION BY person_id ORDER BY version_from) = 1,
          '1900-01-01', strftime(version_from, '%Y-%m-%d')) AS valid_from,
       ifnull(strftime(version_to, '%Y-%m-%d'), '9999-12-31') AS valid_to,
       targets[1] AS kcal_training, targets[2] AS protein_training,
       targets[3] AS kcal_rest, targets[4] AS protein_rest
FROM typed
WHERE list_count(texts) > 0
