WITH s AS (
  SELECT DISTINCT ON (status_id) status_id, created_at, received_at,
         "user".screen_name AS author, text
  FROM statuses
), p AS (
  SELECT status_id, created_at AS ts, author,
         list_filter(string_split(text, ' '), lambda t: starts_with(t, '#')) AS tags,
         coalesce(array_to_string(list_filter(string_split(text, ' '), lambda t: starts_with(t, '@')), ' '), '') AS mentions
  FROM s
), occ AS (
  SELECT status_id, CAST(i AS INTEGER) AS pos, ts, tags[i + 1] AS tag, author, mentions
  FROM p, unnest(range(len(tags))) AS u(i)
  WHERE len(tags) > 0
), w AS (
  SELECT CAST((epoch_us(ts) // 10000000) * 10 + 10 * j AS BIGINT) AS window_end, tag
  FROM occ, unnest(range(1, 13)) AS r(j)
), c AS (
  SELECT window_end, tag, count(*) AS n FROM w GROUP BY window_end, tag
), g AS (
  SELECT c.window_end, c.tag, c.n, coalesce(p.n, 0) AS prev_n, c.n - coalesce(p.n, 0) AS growth
  FROM c LEFT JOIN c AS p ON p.tag = c.tag AND p.window_end = c.window_end - 120
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY growth DESC, tag) AS INTEGER) AS rank FROM g
)
SELECT window_end, rank, tag, n, prev_n, growth FROM r WHERE rank <= 5
