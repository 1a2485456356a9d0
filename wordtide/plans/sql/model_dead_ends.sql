WITH flat AS (
  SELECT archive, w1, unnest(map_keys(successors)) AS w2, unnest(map_values(successors)) AS n
  FROM successor_maps
), merged AS (
  SELECT w1, w2, CAST(sum(n) AS BIGINT) AS n FROM flat GROUP BY w1, w2
), u AS (SELECT * FROM merged WHERE n > 0)
SELECT w2 AS word, count(*) AS in_edges FROM u WHERE w2 NOT IN (SELECT w1 FROM u) GROUP BY w2
