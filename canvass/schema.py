"""Column layout of the survey tables.

The survey platform delivers one wide row per submitted questionnaire.  These
names and types are the storage layout of the ``responses`` table and of the
survey table derived from it; readers use them as an explicit schema instead
of inferring one.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Response metadata, in stored order.
META_FIELDS = [
    ("response_id", T.LongType()),
    ("respondent_id", T.LongType()),
    ("collector_id", T.LongType()),
    ("submitted_at", T.TimestampType()),
    ("received_at", T.TimestampType()),
]

# Answer columns, in stored order (persona_label through comment).
_S, _I = T.StringType(), T.IntegerType()
ANSWER_FIELDS = [
    ("persona_label", _S),
    ("q1_age_group", _S),
    ("q2_activity_last_4weeks", _S),
    ("q3_city_tier", _S),
    ("q4_monthly_income", _S),
    ("q5_fitness_goal", _S),
    ("q6_motivation_type", _S),
    ("q7_activity_level", _S),
    ("q8_workout_home_workout", _I),
    ("q8_workout_gym_weights", _I),
    ("q8_workout_yoga_pilates", _I),
    ("q8_workout_running_walking", _I),
    ("q8_workout_hiit_functional", _I),
    ("q8_workout_sports_outdoor", _I),
    ("q8_workout_dance_zumba", _I),
    ("q8_workout_no_exercise", _I),
    ("q9_workout_time", _S),
    ("q10_motivation_score", _I),
    ("q11_diet_preference", _S),
    ("q12_self_efficacy_score", _I),
    ("q13_junk_food_frequency", _S),
    ("q14_tech_adoption", _S),
    ("q15_stress_level", _I),
    ("q16_health_diabetes", _I),
    ("q16_health_hypertension", _I),
    ("q16_health_thyroid", _I),
    ("q16_health_joint_pain", _I),
    ("q16_health_pcos", _I),
    ("q16_health_asthma", _I),
    ("q16_health_none", _I),
    ("q17_sleep_hours", _S),
    ("q18_biggest_barrier", _S),
    ("q19_current_fitness_spend", _S),
    ("q20_willingness_to_pay", _S),
    ("q21_addon_live_coaching", _I),
    ("q21_addon_wearable_integration", _I),
    ("q21_addon_supplements", _I),
    ("q21_addon_dna_blood_test", _I),
    ("q21_addon_corporate_team_plan", _I),
    ("q21_addon_mental_wellness", _I),
    ("q21_addon_no_addons", _I),
    ("q22_data_comfort", _S),
    ("q23_discovery_channel", _S),
    ("q24_forced_tradeoff", _S),
    ("q25_subscription_intent", _S),
    ("duration_sec", _I),
    ("comment", _S),
]

RESPONSES_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in META_FIELDS + ANSWER_FIELDS]
)
RESPONSE_COLUMNS = [f.name for f in RESPONSES_SCHEMA.fields]
ANSWER_COLUMNS = [n for n, _ in ANSWER_FIELDS]

# String answers whose missing-value tokens are nulled at ingest (not comment).
STRING_ANSWER_COLUMNS = [
    n for n, t in ANSWER_FIELDS if isinstance(t, T.StringType) and n != "comment"
]
INT_ANSWER_COLUMNS = [n for n, t in ANSWER_FIELDS if isinstance(t, T.IntegerType)]

# Ratings on a 1-5 scale.
RATING_COLUMNS = ["q10_motivation_score", "q12_self_efficacy_score", "q15_stress_level"]

# Multi-select families and the health flags: 0/1 integer columns.
WORKOUT_PREFIX = "q8_workout_"
ADDON_PREFIX = "q21_addon_"
HEALTH_PREFIX = "q16_health_"
HEALTH_NONE = "q16_health_none"
BINARY_PREFIXES = (WORKOUT_PREFIX, ADDON_PREFIX, HEALTH_PREFIX)
BINARY_COLUMNS = [c for c in ANSWER_COLUMNS if c.startswith(BINARY_PREFIXES)]

PERSONA = "persona_label"
CITY_TIER = "q3_city_tier"
INCOME = "q4_monthly_income"
INTENT = "q25_subscription_intent"
RESPONDENT = "respondent_id"

# Columns a partner-panel CSV upload carries: respondent_id and the answers.
UPLOAD_FIELDS = [("respondent_id", T.LongType())] + ANSWER_FIELDS
UPLOAD_COLUMNS = [n for n, _ in UPLOAD_FIELDS]
