SELECT DISTINCT ON (status_id) status_id AS post_id, created_at AS ts,
       "user".screen_name AS author, text
FROM statuses
