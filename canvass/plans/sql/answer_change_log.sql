, answers AS (
  SELECT respondent_id, response_id, submitted_at, received_at,
         COLUMNS(* EXCLUDE (respondent_id, response_id, collector_id, submitted_at, received_at, duration_sec, comment))::VARCHAR
  FROM accepted
),
long AS (
  SELECT * FROM answers UNPIVOT INCLUDE NULLS (
    new_value FOR column_name IN (* EXCLUDE (respondent_id, response_id, submitted_at, received_at)))
),
steps AS (
  SELECT *, lag(new_value) OVER w AS old_value, row_number() OVER w AS step FROM long
  WINDOW w AS (PARTITION BY respondent_id, column_name ORDER BY submitted_at, received_at, response_id)
)
SELECT respondent_id, response_id, submitted_at, column_name, old_value, new_value
FROM steps WHERE step > 1 AND old_value IS DISTINCT FROM new_value
