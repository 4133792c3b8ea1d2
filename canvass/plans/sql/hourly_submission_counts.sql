SELECT date_trunc('hour', submitted_at AT TIME ZONE 'UTC') AS window_start, collector_id,
       count(*)::BIGINT AS submissions
FROM accepted
WHERE epoch_us(received_at) - epoch_us(submitted_at) <= 86400000000
GROUP BY 1, 2
