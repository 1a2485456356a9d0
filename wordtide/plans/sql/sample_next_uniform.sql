WITH merged AS (
  SELECT w1, w2, CAST(sum(n) AS BIGINT) AS n
  FROM (SELECT w1, unnest(map_keys(successors)) AS w2, unnest(map_values(successors)) AS n FROM successor_maps)
  GROUP BY w1, w2
), u AS (
  SELECT w1, w2, 1 AS wt FROM merged WHERE n > 0
), r AS (
  SELECT w1, w2, wt, sum(wt) OVER (PARTITION BY w1 ORDER BY w2 ROWS UNBOUNDED PRECEDING) AS hi,
         sum(wt) OVER (PARTITION BY w1) AS total
  FROM u
), seeds AS (
  SELECT walk_id, rtrim(word, chr(10)) AS word FROM walk_seeds
)
SELECT s.walk_id, 1 AS step, r.w2 AS word
FROM seeds s JOIN r ON r.w1 = s.word
WHERE s.word IS NOT NULL AND s.word <> ''
  AND ('0x' || substr(md5('42:' || s.walk_id || ':0'), 1, 15))::BIGINT % r.total >= r.hi - r.wt
  AND ('0x' || substr(md5('42:' || s.walk_id || ':0'), 1, 15))::BIGINT % r.total < r.hi
