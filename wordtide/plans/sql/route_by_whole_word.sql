WITH flat AS (
  SELECT archive, w1, unnest(map_keys(successors)) AS w2, unnest(map_values(successors)) AS n
  FROM successor_maps
), merged AS (
  SELECT w1, w2, CAST(sum(n) AS BIGINT) AS n FROM flat GROUP BY w1, w2
) SELECT w1, w2, n, lower(substr(w1, 1, 1)) AS initial,
  CAST(CASE WHEN (w1 >= 'a' AND w1 <= 'i') OR (w1 >= 'A' AND w1 <= 'I') THEN 1
       WHEN (w1 >= 'j' AND w1 <= 'r') OR (w1 >= 'J' AND w1 <= 'R') THEN 2
       WHEN (w1 >= 's' AND w1 <= 'z') OR (w1 >= 'S' AND w1 <= 'Z') THEN 3 END AS INTEGER) AS bucket
FROM merged WHERE (w1 >= 'a' AND w1 <= 'i') OR (w1 >= 'A' AND w1 <= 'I') OR (w1 >= 'j' AND w1 <= 'r')
  OR (w1 >= 'J' AND w1 <= 'R') OR (w1 >= 's' AND w1 <= 'z') OR (w1 >= 'S' AND w1 <= 'Z')
