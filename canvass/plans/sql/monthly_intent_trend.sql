SELECT month, q25_subscription_intent, n,
       round_even(n / sum(n) OVER (PARTITION BY month) * 100 * 10, 0) / 10 AS pct
FROM (SELECT strftime(submitted_at AT TIME ZONE 'UTC', '%Y-%m') AS month, q25_subscription_intent,
             count(*)::BIGINT AS n FROM segment GROUP BY 1, 2)
