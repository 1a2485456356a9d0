WITH s AS (SELECT DISTINCT ON (status_id) status_id, text FROM statuses),
t AS (SELECT status_id, list_filter(string_split(text, ' '), lambda x: starts_with(x, '#')) AS tags FROM s)
SELECT status_id AS post_id, coalesce(array_to_string(tags, ' '), '') AS hashtags,
       CAST(coalesce(len(tags), 0) AS INTEGER) AS n_tags
FROM t
