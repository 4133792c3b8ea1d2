, d AS (SELECT epoch_us(received_at) - epoch_us(submitted_at) AS us FROM accepted),
b AS (SELECT CASE WHEN us < 0 THEN 'negative' WHEN us < 60000000 THEN 'under_1m'
                  WHEN us < 3600000000 THEN '1m_to_1h' WHEN us < 86400000000 THEN '1h_to_1d'
                  WHEN us < 7 * 86400000000 THEN '1d_to_7d' ELSE 'over_7d' END AS band FROM d)
SELECT band, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM b) AS share FROM b GROUP BY 1
