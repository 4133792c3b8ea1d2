, caps AS (
  SELECT persona_label, quantile_disc(wtp_score, 0.95) AS cap FROM segment WHERE persona_label IS NOT NULL GROUP BY 1
)
SELECT persona_label, count(*) AS n, count(*) FILTER (WHERE is_wtp_outlier = 1) AS n_outliers, avg(wtp_score) AS mean_wtp,
       avg(wtp_score) FILTER (WHERE is_wtp_outlier = 0) AS mean_without_outliers, any_value(cap) AS cap,
       avg(least(wtp_score, cap)) AS mean_winsorised
FROM segment JOIN caps USING (persona_label) GROUP BY persona_label
