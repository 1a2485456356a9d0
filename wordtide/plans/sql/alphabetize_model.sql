WITH flat AS (
  SELECT archive, w1, unnest(map_keys(successors)) AS w2, unnest(map_values(successors)) AS n
  FROM successor_maps
), merged AS (
  SELECT w1, w2, CAST(sum(n) AS BIGINT) AS n FROM flat GROUP BY w1, w2
), routed AS (
  SELECT w1, w2, n, lower(substr(w1, 1, 1)) AS initial,
         CAST(CASE WHEN lower(substr(w1, 1, 1)) BETWEEN 'a' AND 'i' THEN 1
                   WHEN lower(substr(w1, 1, 1)) BETWEEN 'j' AND 'r' THEN 2
                   ELSE 3 END AS INTEGER) AS bucket
  FROM merged WHERE regexp_full_match(substr(w1, 1, 1), '[A-Za-z]')
) SELECT bucket, initial, w1, w2, n, w1 || ' ' || w2 || chr(9) || CAST(n AS VARCHAR) AS line FROM routed
