"""Survey codebook: level orders, labels and the cleaning rules.

Level orders and display labels live in the ``scale_levels`` and
``option_labels`` reference tables.  The
constants below are the fixed parts of the cleaning rules that the dashboard
applies to every survey.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text values read as "missing" (pandas' default NA strings), plus the empty string.
MISSING_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
]
MISSING_VALUES = [""] + MISSING_TOKENS

# Ordinal score columns added by cleaning: score column -> scaled question.
SCORE_COLUMNS = {
    "income_score": "q4_monthly_income",
    "activity4w_score": "q2_activity_last_4weeks",
    "wtp_score": "q20_willingness_to_pay",
    "spend_score": "q19_current_fitness_spend",
    "junk_score": "q13_junk_food_frequency",
    "actlvl_score": "q7_activity_level",
    "tech_score": "q14_tech_adoption",
    "comfort_score": "q22_data_comfort",
}

# Income band used when a city tier has no answered income to take a mode from.
INCOME_FALLBACK = "50000-100000"

# Activity-inconsistency rule: high self-rated activity but few sessions in four weeks.
NOISE_ACTIVITY_LEVELS = ["Highly active", "Athlete"]
NOISE_FOUR_WEEK_BANDS = ["0 times", "1-4 times"]

# Aspirational-outlier rule: top willingness to pay with little current spend.
OUTLIER_WTP_LEVEL = "1000+/month"
OUTLIER_SPEND_BANDS = ["0", "1-500"]

# Subscription intent as a 0/1/2 target; any other answer has no code.
INTENT_CODES = {"Not Interested": 0, "Undecided": 1, "Interested": 2}
INTENT_LEVELS = ["Interested", "Undecided", "Not Interested"]

# Audit labels of the two quality flags.
NOISE_LABELS = {0: "Clean", 1: "Noise (inconsistent)"}
OUTLIER_LABELS = {0: "Normal", 1: "Outlier (aspirational)"}

# The thirteen measures of the correlation matrix, in display order.
CORRELATION_MEASURES = [
    "q10_motivation_score", "q12_self_efficacy_score", "q15_stress_level",
    "income_score", "activity4w_score", "wtp_score", "spend_score",
    "tech_score", "comfort_score", "actlvl_score", "intent_score", "wtp_gap",
    "health_condition_count",
]


def scale_positions(scale_levels: DataFrame) -> Column:
    """The ``scale_levels`` codebook as one map, question -> level -> position.

    Spark computes it inside the plan that uses it, so a table of any size may
    hold the scales, and a report that needs none never reads them.
    """
    known = scale_levels.where("question is not null and level is not null")
    levels = known.groupBy("question", "level").agg(F.min("position").cast("int").alias("position"))
    per_question = levels.groupBy("question").agg(F.map_from_entries(F.collect_list(F.struct("level", "position"))).alias("levels"))
    return per_question.agg(F.map_from_entries(F.collect_list(F.struct("question", "levels")))).scalar()


def display_labels(option_labels: DataFrame, family: str | None = None) -> Column:
    """Display labels as one lazy map, column name -> label, optionally of one family."""
    df = option_labels if family is None else option_labels.where(F.col("family") == family)
    one_each = df.where("column_name is not null").groupBy("column_name").agg(F.min("label").alias("label"))
    return one_each.agg(F.map_from_entries(F.collect_list(F.struct("column_name", "label")))).scalar()
