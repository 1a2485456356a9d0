WITH split AS (
  SELECT path, line_no, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS w FROM text_lines
), words AS (
  SELECT path, line_no, i, w[i] AS word FROM split, unnest(range(1, len(w) + 1)) AS u(i)
), pairs AS (
  SELECT word AS w1, lead(word) OVER (PARTITION BY path ORDER BY line_no, i) AS w2 FROM words
)
SELECT w1, w2, count(*) AS n FROM pairs WHERE w2 IS NOT NULL GROUP BY w1, w2
