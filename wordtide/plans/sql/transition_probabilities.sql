WITH flat AS (
  SELECT archive, w1, unnest(map_keys(successors)) AS w2, unnest(map_values(successors)) AS n
  FROM successor_maps
), merged AS (
  SELECT w1, w2, CAST(sum(n) AS BIGINT) AS n FROM flat GROUP BY w1, w2
) SELECT w1, w2, n, CAST(sum(n) OVER (PARTITION BY w1) AS BIGINT) AS total,
  CASE WHEN sum(n) OVER (PARTITION BY w1) = 0 THEN NULL ELSE n / sum(n) OVER (PARTITION BY w1) END AS p FROM merged
