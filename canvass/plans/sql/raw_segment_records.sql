SELECT respondent_id, persona_label, q4_monthly_income, q18_biggest_barrier, q20_willingness_to_pay, q24_forced_tradeoff, comment
FROM survey
WHERE (persona_label IS NULL OR persona_label IN ('Sedentary Skeptic', 'Budget-Conscious Student'))
  AND (q3_city_tier IS NULL OR q3_city_tier IN ('Tier 3', 'Rural'))
  AND q25_subscription_intent IN ('Undecided', 'Not Interested')
