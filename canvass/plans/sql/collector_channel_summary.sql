, flagged AS (
  SELECT collector_id, q4_monthly_income, q25_subscription_intent,
    CASE WHEN q7_activity_level IN ('Highly active', 'Athlete')
          AND q2_activity_last_4weeks IN ('0 times', '1-4 times') THEN 1 ELSE 0 END AS noise,
    CASE WHEN q20_willingness_to_pay = '1000+/month'
          AND q19_current_fitness_spend IN ('0', '1-500') THEN 1 ELSE 0 END AS outlier
  FROM survey)
SELECT c.channel, count(DISTINCT f.collector_id)::BIGINT AS collectors, count(*)::BIGINT AS respondents,
       sum(noise)::DOUBLE / count(*) * 100 AS noise_pct, sum(outlier)::DOUBLE / count(*) * 100 AS outlier_pct,
       count(*) FILTER (WHERE q4_monthly_income IS NULL)::DOUBLE / count(*) * 100 AS income_missing_pct,
       count(*) FILTER (WHERE q25_subscription_intent = 'Interested')::DOUBLE / count(*) * 100 AS interested_pct
FROM flagged f LEFT JOIN collectors c ON c.collector_id = f.collector_id
GROUP BY c.channel
