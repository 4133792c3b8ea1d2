SELECT respondent_id, count(*)::BIGINT AS submissions, min(submitted_at) AS first_submitted_at,
       max(submitted_at) AS last_submitted_at,
       arg_max(response_id, (submitted_at, received_at, response_id)) AS kept_response_id
FROM accepted GROUP BY 1 HAVING count(*) >= 2
