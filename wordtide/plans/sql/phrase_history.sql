WITH f AS (
  SELECT shard, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM ngram_lines
), parsed AS (
  SELECT shard, f[1] AS w1, f[2] AS w2,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS n,
         len(f) >= 4 AND n IS NOT NULL AS good
  FROM f
), dated AS (
  SELECT w1, w2, year, sum(n) AS n FROM parsed WHERE good AND year IS NOT NULL AND n > 0 GROUP BY w1, w2, year
), shares AS (
  SELECT *, sum(n) OVER (PARTITION BY year) AS total FROM dated
), peaks AS (
  SELECT * FROM shares a WHERE NOT EXISTS (
    SELECT 1 FROM shares b WHERE b.w1 = a.w1 AND b.w2 = a.w2
      AND (b.n * a.total > a.n * b.total OR (b.n * a.total = a.n * b.total AND b.year < a.year)))
), spans AS (
  SELECT w1, w2, min(year) AS first_year, max(year) AS last_year FROM dated GROUP BY w1, w2
)
SELECT w1, w2, first_year, last_year, year AS peak_year, CAST(n AS DOUBLE) / CAST(total AS DOUBLE) AS peak_share
FROM spans JOIN peaks USING (w1, w2)
