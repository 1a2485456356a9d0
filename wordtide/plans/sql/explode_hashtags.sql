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
)
SELECT status_id, pos, ts, tag, author, mentions FROM occ
