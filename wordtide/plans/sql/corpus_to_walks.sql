WITH RECURSIVE f AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS fs FROM ngram_lines
), merged AS (
  SELECT fs[1] AS w1, fs[2] AS w2, CAST(sum(TRY_CAST(fs[4] AS BIGINT)) AS BIGINT) AS n
  FROM f WHERE len(fs) >= 4 AND regexp_full_match(fs[4], '[+-]?[0-9]+') AND TRY_CAST(fs[4] AS BIGINT) IS NOT NULL
  GROUP BY 1, 2
), u AS (
  SELECT w1, w2, n AS wt FROM merged WHERE n > 0
), r AS (
  SELECT w1, w2, wt, sum(wt) OVER (PARTITION BY w1 ORDER BY w2 ROWS UNBOUNDED PRECEDING) AS hi,
         sum(wt) OVER (PARTITION BY w1) AS total
  FROM u
), seeds AS (
  SELECT walk_id, rtrim(word, chr(10)) AS word, max_words FROM walk_seeds
), walk(walk_id, step, word, max_words) AS (
  SELECT walk_id, 0, word, max_words FROM seeds
  WHERE word IS NOT NULL AND word <> '' AND max_words > 0
  UNION ALL
  SELECT w.walk_id, w.step + 1, r.w2, w.max_words
  FROM walk w JOIN r ON r.w1 = w.word
  WHERE w.step + 1 < w.max_words
    AND ('0x' || substr(md5('42:' || w.walk_id || ':' || w.step), 1, 15))::BIGINT % r.total >= r.hi - r.wt
    AND ('0x' || substr(md5('42:' || w.walk_id || ':' || w.step), 1, 15))::BIGINT % r.total < r.hi
)
SELECT walk_id, CAST(step AS INTEGER) AS step, word FROM walk
