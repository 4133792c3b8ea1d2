, long AS (
  SELECT * FROM (SELECT q25_subscription_intent AS intent, persona_label, q1_age_group, q2_activity_last_4weeks, q3_city_tier,
      q4_monthly_income, q5_fitness_goal, q6_motivation_type, q7_activity_level, q9_workout_time, q11_diet_preference,
      q13_junk_food_frequency, q14_tech_adoption, q17_sleep_hours, q18_biggest_barrier, q19_current_fitness_spend,
      q20_willingness_to_pay, q22_data_comfort, q23_discovery_channel, q24_forced_tradeoff FROM segment)
  UNPIVOT (answer FOR question IN (* EXCLUDE (intent)))
),
by_answer AS (SELECT question, answer, count(*) AS r FROM long GROUP BY ALL),
by_intent AS (SELECT question, intent, count(*) AS c FROM long GROUP BY ALL),
by_pair AS (SELECT question, answer, intent, count(*) AS o FROM long GROUP BY ALL),
sizes AS (SELECT question, count(*) AS n, count(DISTINCT answer) AS a, count(DISTINCT intent) AS b FROM long GROUP BY 1),
expected AS (
  SELECT question, r * c / n::DOUBLE AS e, coalesce(o, 0) AS o
  FROM by_answer JOIN by_intent USING (question) JOIN sizes USING (question) LEFT JOIN by_pair USING (question, answer, intent)
),
measured AS (
  SELECT question, n, CASE WHEN a > 1 AND b > 1 THEN sum((o - e) * (o - e) / e) ELSE 0 END AS chi_square,
         (CASE WHEN a > 1 AND b > 1 THEN (a - 1) * (b - 1) ELSE 0 END)::INTEGER AS degrees_of_freedom, least(a, b) - 1 AS k
  FROM expected JOIN sizes USING (question) GROUP BY question, n, a, b
),
strengths AS (SELECT *, CASE WHEN k > 0 THEN sqrt(chi_square / (n * k)) END AS cramers_v FROM measured)
SELECT question, n, chi_square, degrees_of_freedom, cramers_v,
       row_number() OVER (ORDER BY cramers_v DESC NULLS LAST, question)::INTEGER AS rank
FROM strengths
