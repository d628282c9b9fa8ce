-- Feed messages received more than an hour after their event.
WITH a AS (SELECT DISTINCT ON (arrival_id) * FROM posting_arrivals)
SELECT arrival_id, job_id, event_time, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT)
         AS delay_seconds
FROM a WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000
