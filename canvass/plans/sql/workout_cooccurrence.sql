, opts AS (SELECT column_name FROM (DESCRIBE SELECT * FROM segment) WHERE starts_with(column_name, 'q8_workout_')),
ids AS (SELECT row_number() OVER () AS rid, COLUMNS('^q8_workout_') FROM segment),
long AS (UNPIVOT ids ON COLUMNS('^q8_workout_') INTO NAME column_name VALUE v),
chosen AS (SELECT rid, column_name FROM long WHERE v = 1),
n AS (SELECT count(*)::DOUBLE AS rows FROM segment),
single AS (SELECT column_name, count(*) AS c FROM chosen GROUP BY 1),
pairs AS (SELECT a.column_name AS option_a, b.column_name AS option_b
          FROM opts a JOIN opts b ON a.column_name < b.column_name),
both_counts AS (SELECT x.column_name AS option_a, y.column_name AS option_b, count(*) AS c
          FROM chosen x JOIN chosen y ON x.rid = y.rid AND x.column_name < y.column_name GROUP BY 1, 2)
SELECT p.option_a, p.option_b, coalesce(bc.c, 0)::BIGINT AS both,
       coalesce(bc.c, 0) / n.rows AS support,
       CASE WHEN coalesce(sa.c, 0) > 0 AND coalesce(sb.c, 0) > 0
            THEN (coalesce(bc.c, 0) / n.rows) / ((sa.c / n.rows) * (sb.c / n.rows)) END AS lift
FROM pairs p CROSS JOIN n
LEFT JOIN both_counts bc ON bc.option_a = p.option_a AND bc.option_b = p.option_b
LEFT JOIN single sa ON sa.column_name = p.option_a
LEFT JOIN single sb ON sb.column_name = p.option_b
