-- Survey pipeline in DuckDB SQL: validation, token nulling, copy collapse,
-- latest submission per respondent, cleaning and the default segment.
-- Every query file continues this WITH list.
WITH
tagged AS (
  SELECT *,
    CASE
      WHEN respondent_id IS NULL THEN 'no_respondent'
      WHEN submitted_at IS NULL THEN 'no_submit_time'
      WHEN q10_motivation_score NOT BETWEEN 1 AND 5 OR q12_self_efficacy_score NOT BETWEEN 1 AND 5 OR q15_stress_level NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
      WHEN q8_workout_home_workout NOT IN (0, 1) OR q8_workout_gym_weights NOT IN (0, 1) OR q8_workout_yoga_pilates NOT IN (0, 1) OR q8_workout_running_walking NOT IN (0, 1) OR q8_workout_hiit_functional NOT IN (0, 1) OR q8_workout_sports_outdoor NOT IN (0, 1) OR q8_workout_dance_zumba NOT IN (0, 1) OR q8_workout_no_exercise NOT IN (0, 1) OR q16_health_diabetes NOT IN (0, 1) OR q16_health_hypertension NOT IN (0, 1) OR q16_health_thyroid NOT IN (0, 1) OR q16_health_joint_pain NOT IN (0, 1) OR q16_health_pcos NOT IN (0, 1) OR q16_health_asthma NOT IN (0, 1) OR q16_health_none NOT IN (0, 1) OR q21_addon_live_coaching NOT IN (0, 1) OR q21_addon_wearable_integration NOT IN (0, 1) OR q21_addon_supplements NOT IN (0, 1) OR q21_addon_dna_blood_test NOT IN (0, 1) OR q21_addon_corporate_team_plan NOT IN (0, 1) OR q21_addon_mental_wellness NOT IN (0, 1) OR q21_addon_no_addons NOT IN (0, 1) THEN 'flag_not_binary'
    END AS reason
  FROM responses
),
accepted_rows AS (
  SELECT
    response_id,
    respondent_id,
    collector_id,
    submitted_at,
    received_at,
    CASE WHEN persona_label IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE persona_label END AS persona_label,
    CASE WHEN q1_age_group IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q1_age_group END AS q1_age_group,
    CASE WHEN q2_activity_last_4weeks IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q2_activity_last_4weeks END AS q2_activity_last_4weeks,
    CASE WHEN q3_city_tier IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q3_city_tier END AS q3_city_tier,
    CASE WHEN q4_monthly_income IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q4_monthly_income END AS q4_monthly_income,
    CASE WHEN q5_fitness_goal IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q5_fitness_goal END AS q5_fitness_goal,
    CASE WHEN q6_motivation_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q6_motivation_type END AS q6_motivation_type,
    CASE WHEN q7_activity_level IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q7_activity_level END AS q7_activity_level,
    q8_workout_home_workout,
    q8_workout_gym_weights,
    q8_workout_yoga_pilates,
    q8_workout_running_walking,
    q8_workout_hiit_functional,
    q8_workout_sports_outdoor,
    q8_workout_dance_zumba,
    q8_workout_no_exercise,
    CASE WHEN q9_workout_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q9_workout_time END AS q9_workout_time,
    q10_motivation_score,
    CASE WHEN q11_diet_preference IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q11_diet_preference END AS q11_diet_preference,
    q12_self_efficacy_score,
    CASE WHEN q13_junk_food_frequency IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q13_junk_food_frequency END AS q13_junk_food_frequency,
    CASE WHEN q14_tech_adoption IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q14_tech_adoption END AS q14_tech_adoption,
    q15_stress_level,
    q16_health_diabetes,
    q16_health_hypertension,
    q16_health_thyroid,
    q16_health_joint_pain,
    q16_health_pcos,
    q16_health_asthma,
    q16_health_none,
    CASE WHEN q17_sleep_hours IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q17_sleep_hours END AS q17_sleep_hours,
    CASE WHEN q18_biggest_barrier IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q18_biggest_barrier END AS q18_biggest_barrier,
    CASE WHEN q19_current_fitness_spend IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q19_current_fitness_spend END AS q19_current_fitness_spend,
    CASE WHEN q20_willingness_to_pay IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q20_willingness_to_pay END AS q20_willingness_to_pay,
    q21_addon_live_coaching,
    q21_addon_wearable_integration,
    q21_addon_supplements,
    q21_addon_dna_blood_test,
    q21_addon_corporate_team_plan,
    q21_addon_mental_wellness,
    q21_addon_no_addons,
    CASE WHEN q22_data_comfort IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q22_data_comfort END AS q22_data_comfort,
    CASE WHEN q23_discovery_channel IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q23_discovery_channel END AS q23_discovery_channel,
    CASE WHEN q24_forced_tradeoff IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q24_forced_tradeoff END AS q24_forced_tradeoff,
    CASE WHEN q25_subscription_intent IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE q25_subscription_intent END AS q25_subscription_intent,
    duration_sec,
    comment
  FROM tagged WHERE reason IS NULL
),
accepted AS (
  SELECT * EXCLUDE (rn_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY response_id) AS rn_id FROM accepted_rows
  ) WHERE rn_id = 1
),
quarantine AS (
  SELECT response_id, respondent_id, collector_id, received_at, reason FROM (
    SELECT *, row_number() OVER (PARTITION BY response_id) AS rn_id FROM tagged WHERE reason IS NOT NULL
  ) WHERE rn_id = 1
),
survey AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY respondent_id ORDER BY submitted_at DESC, received_at DESC, response_id DESC) AS rn
    FROM accepted WHERE respondent_id IS NOT NULL
  ) WHERE rn = 1
),
tier_income AS (
  SELECT q3_city_tier AS tier, q4_monthly_income AS income, count(*) AS n
  FROM survey WHERE q3_city_tier IS NOT NULL AND q4_monthly_income IS NOT NULL
  GROUP BY 1, 2
),
tier_mode AS (
  SELECT tier, income AS mode_income FROM (
    SELECT *, row_number() OVER (PARTITION BY tier ORDER BY n DESC, income ASC) AS rn FROM tier_income
  ) WHERE rn = 1
),
imputed AS (
  SELECT s.* REPLACE (
        coalesce(s.q4_monthly_income, m.mode_income, '50000-100000') AS q4_monthly_income,
        coalesce(q16_health_diabetes, 0)::INTEGER AS q16_health_diabetes,
        coalesce(q16_health_hypertension, 0)::INTEGER AS q16_health_hypertension,
        coalesce(q16_health_thyroid, 0)::INTEGER AS q16_health_thyroid,
        coalesce(q16_health_joint_pain, 0)::INTEGER AS q16_health_joint_pain,
        coalesce(q16_health_pcos, 0)::INTEGER AS q16_health_pcos,
        coalesce(q16_health_asthma, 0)::INTEGER AS q16_health_asthma,
        coalesce(q16_health_none, 0)::INTEGER AS q16_health_none)
  FROM survey s LEFT JOIN tier_mode m ON s.q3_city_tier = m.tier
),
scored AS (
  SELECT i.*,
    coalesce((SELECT min(sl.position) FROM scale_levels sl WHERE sl.question = 'q4_monthly_income' AND sl.level = i.q4_monthly_income), 0)::INTEGER AS income_score,
    coalesce((SELECT min(sl.position) FROM scale_levels sl WHERE sl.question = 'q2_activity_last_4weeks' AND sl.level = i.q2_activity_last_4weeks), 0)::INTEGER AS activity4w_score,
    coalesce((SELECT min(sl.position) FROM scale_levels sl WHERE sl.question = 'q20_willingness_to_pay' AND sl.level = i.q20_willingness_to_pay), 0)::INTEGER AS wtp_score,
    coalesce((SELECT min(sl.position) FROM scale_levels sl WHERE sl.question = 'q19_current_fitness_spend' AND sl.level = i.q19_current_fitness_spend), 0)::INTEGER AS spend_score,
    coalesce((SELECT min(sl.position) FROM scale_levels sl WHERE sl.question = 'q13_junk_food_frequency' AND sl.level = i.q13_junk_food_frequency), 0)::INTEGER AS junk_score,
    coalesce((SELECT min(sl.position) FROM scale_levels sl WHERE sl.question = 'q7_activity_level' AND sl.level = i.q7_activity_level), 0)::INTEGER AS actlvl_score,
    coalesce((SELECT min(sl.position) FROM scale_levels sl WHERE sl.question = 'q14_tech_adoption' AND sl.level = i.q14_tech_adoption), 0)::INTEGER AS tech_score,
    coalesce((SELECT min(sl.position) FROM scale_levels sl WHERE sl.question = 'q22_data_comfort' AND sl.level = i.q22_data_comfort), 0)::INTEGER AS comfort_score
  FROM imputed i
),
clean AS (
  SELECT *,
    (wtp_score - spend_score)::INTEGER AS wtp_gap,
    CASE WHEN q7_activity_level IN ('Highly active', 'Athlete')
          AND q2_activity_last_4weeks IN ('0 times', '1-4 times') THEN 1 ELSE 0 END AS is_noise_row,
    CASE WHEN q20_willingness_to_pay = '1000+/month'
          AND q19_current_fitness_spend IN ('0', '1-500') THEN 1 ELSE 0 END AS is_wtp_outlier,
    CASE q25_subscription_intent WHEN 'Not Interested' THEN 0 WHEN 'Undecided' THEN 1
         WHEN 'Interested' THEN 2 END AS intent_score,
    (coalesce(q16_health_diabetes, 0) + coalesce(q16_health_hypertension, 0) + coalesce(q16_health_thyroid, 0) + coalesce(q16_health_joint_pain, 0) + coalesce(q16_health_pcos, 0) + coalesce(q16_health_asthma, 0))::INTEGER AS health_condition_count
  FROM scored
),
segment AS (
  SELECT * FROM clean
  WHERE q25_subscription_intent IN ('Interested', 'Undecided', 'Not Interested')
)
