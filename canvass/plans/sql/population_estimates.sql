, shares(persona_label, share) AS (
  VALUES ('Aspiring Urban Professional', 28), ('Budget-Conscious Student', 18), ('Health-Driven Middle-Ager', 15),
         ('Sedentary Skeptic', 17), ('Homemaker Wellness Seeker', 12), ('Fitness Enthusiast', 10)
),
weighed AS (SELECT *, share / count(*) OVER (PARTITION BY persona_label)::DOUBLE AS weight FROM clean JOIN shares USING (persona_label)),
long AS (
  SELECT * FROM (SELECT weight, q1_age_group, q2_activity_last_4weeks, q3_city_tier, q4_monthly_income, q5_fitness_goal,
      q6_motivation_type, q7_activity_level, q9_workout_time, q11_diet_preference, q13_junk_food_frequency, q14_tech_adoption,
      q17_sleep_hours, q18_biggest_barrier, q19_current_fitness_spend, q20_willingness_to_pay, q22_data_comfort,
      q23_discovery_channel, q24_forced_tradeoff, q25_subscription_intent FROM weighed)
  UNPIVOT (value FOR question IN (* EXCLUDE (weight)))
)
SELECT question, value, count(*) AS n, count(*) * 100.0::DOUBLE / sum(count(*)) OVER (PARTITION BY question) AS sample_pct,
       sum(weight) * 100 / sum(sum(weight)) OVER (PARTITION BY question) AS population_pct
FROM long GROUP BY question, value
