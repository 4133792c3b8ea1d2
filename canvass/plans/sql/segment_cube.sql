SELECT grouping(persona_label) = 0 AS by_persona, grouping(q3_city_tier) = 0 AS by_tier,
       grouping(q25_subscription_intent) = 0 AS by_intent,
       persona_label, q3_city_tier, q25_subscription_intent, count(*) AS respondents,
       count(*) FILTER (WHERE is_noise_row = 1) AS noise_rows, count(*) FILTER (WHERE is_wtp_outlier = 1) AS wtp_outliers,
       sum(wtp_score)::BIGINT AS wtp_sum,
       coalesce(sum(q12_self_efficacy_score), 0)::BIGINT AS efficacy_sum, count(q12_self_efficacy_score) AS efficacy_n,
       coalesce(sum(q10_motivation_score), 0)::BIGINT AS motivation_sum, count(q10_motivation_score) AS motivation_n
FROM clean GROUP BY CUBE (persona_label, q3_city_tier, q25_subscription_intent)
