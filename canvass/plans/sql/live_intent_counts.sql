SELECT persona_label, q25_subscription_intent, count(*)::BIGINT AS n
FROM survey
WHERE persona_label IS NOT NULL
  AND q25_subscription_intent IN ('Interested', 'Undecided', 'Not Interested')
GROUP BY 1, 2
