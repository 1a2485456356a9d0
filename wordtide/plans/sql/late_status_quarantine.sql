SELECT DISTINCT ON (status_id) status_id, created_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS lag_s,
       "user".screen_name AS author
FROM statuses
WHERE epoch_us(received_at) - epoch_us(created_at) > 600000000
