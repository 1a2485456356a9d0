WITH f AS (
  SELECT shard, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM ngram_lines
), parsed AS (
  SELECT shard, f[1] AS w1, f[2] AS w2,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS n,
         len(f) >= 4 AND n IS NOT NULL AS good
  FROM f
), saved AS (
  SELECT archive, w1, unnest(map_keys(successors)) AS w2, unnest(map_values(successors)) AS n FROM successor_maps
), pairs AS (
  SELECT shard AS archive, w1, w2, sum(n) AS c FROM parsed WHERE good GROUP BY ALL HAVING sum(n) > 0
), models AS (
  SELECT k.archive, w1, w2, sum(n) AS n
  FROM (SELECT DISTINCT archive FROM pairs) k JOIN saved s ON s.archive <> k.archive GROUP BY ALL HAVING sum(n) > 0
), chances AS (
  SELECT archive, w1, w2, n / sum(n) OVER (PARTITION BY archive, w1) AS p FROM models
)
SELECT archive, CAST(sum(c) AS BIGINT) AS n_pairs, CAST(coalesce(sum(c) FILTER (WHERE p IS NOT NULL), 0) AS BIGINT) AS n_known,
       exp(-sum(c * ln(p)) / sum(c) FILTER (WHERE p IS NOT NULL)) AS perplexity
FROM pairs LEFT JOIN chances USING (archive, w1, w2) GROUP BY archive
