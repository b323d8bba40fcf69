-- The pairs and triples of foods in enough sittings, by listing all of them.
WITH eaten AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY person_id, entry_date, lower(trim(meal, ' '))) AS sitting, food
    FROM counted_food_entries
    WHERE food IS NOT NULL AND trim(meal, ' ') != ''
), pairs AS (
    SELECT sitting, one.food AS food_1, other.food AS food_2
    FROM eaten AS one JOIN eaten AS other USING (sitting)
    WHERE one.food < other.food
), combinations AS (
    SELECT food_1, food_2, '' AS food_3 FROM pairs
    UNION ALL
    SELECT food_1, food_2, food FROM pairs JOIN eaten USING (sitting) WHERE food_2 < food
)
SELECT food_1, food_2, food_3, count(*) AS sittings, count(*) / (SELECT max(sitting) FROM eaten) AS share
FROM combinations
GROUP BY food_1, food_2, food_3
HAVING count(*) >= 3 AND 1000 * count(*) >= (SELECT max(sitting) FROM eaten)
