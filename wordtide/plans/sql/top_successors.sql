WITH flat AS (
  SELECT archive, w1, unnest(map_keys(successors)) AS w2, unnest(map_values(successors)) AS n
  FROM successor_maps
), merged AS (
  SELECT w1, w2, CAST(sum(n) AS BIGINT) AS n FROM flat GROUP BY w1, w2
), r AS (SELECT w1, CAST(row_number() OVER (PARTITION BY w1 ORDER BY n DESC, w2) AS INTEGER) AS rank, w2, n FROM merged WHERE n > 0)
SELECT * FROM r WHERE rank <= 3
