SELECT (submitted_at AT TIME ZONE 'UTC')::DATE AS day, collector_id,
       count(*)::BIGINT AS submissions, count(DISTINCT respondent_id)::BIGINT AS respondents,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(submitted_at) > 86400000000)::BIGINT AS late_rows
FROM accepted GROUP BY 1, 2
