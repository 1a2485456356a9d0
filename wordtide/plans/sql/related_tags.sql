WITH s AS (
  SELECT DISTINCT ON (status_id) status_id, text FROM statuses
), t AS (
  SELECT DISTINCT status_id, unnest(list_filter(string_split(text, ' '), lambda t: starts_with(t, '#'))) AS tag FROM s
), n AS (
  SELECT tag, count(*) AS n FROM t GROUP BY tag
), pairs AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both
  FROM t a JOIN t b ON a.status_id = b.status_id AND a.tag < b.tag GROUP BY ALL
)
SELECT tag_a, tag_b, n_both, na.n AS n_a, nb.n AS n_b, n_both / (na.n + nb.n - n_both) AS overlap
FROM pairs JOIN n na ON na.tag = tag_a JOIN n nb ON nb.tag = tag_b
