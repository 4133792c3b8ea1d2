"""Report tables of the survey dashboard.

Each public function takes a Spark session and the folder holding the survey
warehouse tables (``responses.parquet``, ``scale_levels.parquet``, ...), and
returns a lazy DataFrame.  Segment reports accept an optional ``selection``
(column -> allowed values, see :func:`canvass.operators.selection.segment_predicate`);
the default is every persona and city tier and the three listed intents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.codebook import (
    CORRELATION_MEASURES,
    NOISE_ACTIVITY_LEVELS,
    NOISE_FOUR_WEEK_BANDS,
    NOISE_LABELS,
    OUTLIER_LABELS,
    OUTLIER_SPEND_BANDS,
    OUTLIER_WTP_LEVEL,
)
from canvass.functions.scalar import first_word, format_value, percent, utc_date, utc_month
from canvass.operators import profiling, stats, tabulate
from canvass.operators.clean import flag_rule
from canvass.operators.ingest import LATEST_ORDER, accepted_rows, latest_whole_rows, merge_latest, reject_reason
from canvass.operators.ingest import latest_response_per_respondent as latest_per_respondent
from canvass.operators.selection import sample_rows, segment_predicate
from canvass.plans.survey import DEFAULT_SELECTION, Survey, added, new_output_dir, stored, survey_for
from canvass.schema import (
    ADDON_PREFIX,
    CITY_TIER,
    INCOME,
    INTENT,
    PERSONA,
    RESPONDENT,
    STRING_ANSWER_COLUMNS,
    WORKOUT_PREFIX,
)
from canvass.sources.tables import read_table
from canvass.sources.uploads import import_uploads, upload_times
from canvass.streaming.versioned import VersionedTable

Selection = Mapping[str, Sequence | None] | None


def _seg(spark: SparkSession, tables_dir: str, selection: Selection) -> tuple[Survey, DataFrame]:
    s = survey_for(spark, tables_dir)
    return s, s.segment(selection)


# ---------------------------------------------------------------- ingest

def ingest_responses(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Store accepted submissions (tokens nulled, copies collapsed) and set invalid ones aside.

    The rows go to the tables ``accepted`` and ``quarantine`` in ``folder``, which
    may hold those of earlier deliveries; returns the accepted ones.  Loading a
    delivery again adds nothing.
    """
    folder = folder or new_output_dir(spark, "ingest")
    s = survey_for(spark, tables_dir)
    added(s.quarantine, f"{folder}/quarantine", "response_id")
    return added(s.whole_accepted, f"{folder}/accepted", "response_id")


def quarantine_responses(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Store rejected submissions with the first validation rule each breaks, and return them."""
    return stored(survey_for(spark, tables_dir).quarantine, folder or new_output_dir(spark, "quarantine"))


def _upsert(spark: SparkSession, folder: str, rows: DataFrame, merge) -> DataFrame:
    """Merge ``rows`` into the table that ``folder`` holds, as a new snapshot, and return it."""
    table = VersionedTable(folder)
    version = table.latest(spark)
    current = None if version is None else table.read(spark, version)
    new = 0 if version is None else version + 1
    table.write(merge(current, rows), new)
    return table.read(spark, new)


def latest_response_per_respondent(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the accepted submissions into the survey table in ``folder`` and return it.

    Each respondent keeps the latest submission, so running a batch again, or
    batches in another order, gives the same table.
    """
    accepted = accepted_rows(survey_for(spark, tables_dir).raw)
    return _upsert(spark, folder or new_output_dir(spark, "survey"), accepted, merge_latest)


def clean_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean survey: income and health gaps filled, scores and quality flags added."""
    return survey_for(spark, tables_dir).whole_clean


def upload_survey_merge(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Merge platform submissions and all partner uploads into one survey table.

    The newest answers of each respondent count, whichever way they came; an
    uploaded line counts from the time of its upload. Lines that break a rule
    for submissions are stored in ``rejected``, the table in ``survey``.
    """
    folder = folder or new_output_dir(spark, "merged-survey")
    platform = accepted_rows(survey_for(spark, tables_dir).raw)
    lines = read_table(spark, tables_dir, "upload_lines").unionByName(read_table(spark, tables_dir, "followup_lines"))
    uploaded = import_uploads(lines).join(upload_times(lines), "upload_id").withColumns(
        {"submitted_at": F.col("uploaded_at"), "received_at": F.col("uploaded_at")}
    ).drop("uploaded_at").withColumn("reason", reject_reason())
    # Parsing costs far more than reading the parsed lines again.
    uploaded = stored(uploaded, new_output_dir(spark, "parsed-uploads"))
    rejected = uploaded.where("reason is not null").select("upload_id", "line_no", "respondent_id", "reason")
    added(rejected, f"{folder}/rejected", "upload_id", "line_no")
    both = platform.unionByName(uploaded.where("reason is null").drop("reason"), allowMissingColumns=True)
    order = [*LATEST_ORDER, "upload_id", "line_no"]
    return _upsert(spark, f"{folder}/survey", both, lambda old, new: latest_whole_rows(
        new if old is None else old.unionByName(new), order=order))


# ---------------------------------------------------------------- streaming

def _run_stream(spark: SparkSession, tables_dir: str, start, read, name: str, folder: str | None) -> DataFrame:
    """Read all files that are there; a run into the folder of an earlier one goes on where that one stopped."""
    from canvass.sources.tables import table_path
    root = folder or new_output_dir(spark, name)
    q = start(spark, table_path(tables_dir, "responses"), f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return read(spark, f"{root}/out")


def stream_ingest_responses(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the responses into the accepted store, quarantine and survey table;
    returns the survey table once every available file has been read."""
    from canvass.streaming.ingest_stream import read_survey, start_survey_stream
    return _run_stream(spark, tables_dir, start_survey_stream, read_survey, "stream-ingest", folder)


def live_intent_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Respondents per persona and intent, maintained incrementally from the stream."""
    from canvass.streaming.ingest_stream import read_intent_counts, start_live_intent_counts
    return _run_stream(spark, tables_dir, start_live_intent_counts, read_intent_counts, "live-counts", folder)


def hourly_submission_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Accepted on-time submissions per UTC submission hour and collector, from the stream."""
    from canvass.streaming.ingest_stream import read_hourly_counts, start_hourly_counts
    return _run_stream(spark, tables_dir, start_hourly_counts, read_hourly_counts, "hourly-counts", folder)


def live_intent_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of :func:`live_intent_counts`: cell counts over the survey table."""
    survey = survey_for(spark, tables_dir).survey
    cells = survey.where(F.col(PERSONA).isNotNull() & F.col(INTENT).isin(list(DEFAULT_SELECTION[INTENT])))
    return cells.groupBy(PERSONA, INTENT).agg(F.count(F.lit(1)).alias("n"))


def hourly_submission_counts_batch(spark: SparkSession, tables_dir: str, allowance_hours: int = 24) -> DataFrame:
    """Batch form of :func:`hourly_submission_counts`."""
    from canvass.functions.scalar import utc_hour_start
    acc = survey_for(spark, tables_dir).accepted
    on_time = acc.where(_delay_micros() <= F.lit(allowance_hours * 3_600 * 1_000_000))
    return on_time.groupBy(utc_hour_start("submitted_at").alias("window_start"), "collector_id").agg(
        F.count(F.lit(1)).alias("submissions"))


# ---------------------------------------------------------------- raw data tab

def export_raw_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the whole uncleaned survey as CSV part files and read the export back.

    ``out_dir`` defaults to a fresh folder under the shared checkpoint folder.
    The returned DataFrame is the exported data as read from the files.
    """
    from canvass.sources.csv_io import read_csv, write_csv
    survey = survey_for(spark, tables_dir).whole_survey
    target = out_dir or new_output_dir(spark, "survey-csv")
    write_csv(survey, target)
    return read_csv(spark, target, survey.schema)


def raw_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and missing cells of the survey before cleaning."""
    return profiling.null_total(survey_for(spark, tables_dir).whole_survey)


RAW_VIEW_COLUMNS = [RESPONDENT, PERSONA, "q1_age_group", CITY_TIER, INCOME, "q5_fitness_goal",
                    "q7_activity_level", "q11_diet_preference", "q20_willingness_to_pay", INTENT]


def raw_view(spark: SparkSession, tables_dir: str, selection: Selection = None,
             columns: Sequence[str] = RAW_VIEW_COLUMNS) -> DataFrame:
    """The uncleaned survey through its own segment filter, chosen columns only."""
    from canvass.operators.selection import filter_segments
    sel = DEFAULT_SELECTION if selection is None else selection
    return filter_segments(survey_for(spark, tables_dir).survey, sel).select(*columns)


def raw_missing_top15(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 columns with most nulls before cleaning (count, % of rows, rank)."""
    return profiling.null_profile(survey_for(spark, tables_dir).whole_survey, top=15, dp=2)


def raw_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns per stored Spark type of the survey table, with their share."""
    return profiling.dtype_profile(survey_for(spark, tables_dir).survey)


def off_scale_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored answers of scaled questions that match none of the codebook's levels."""
    s = survey_for(spark, tables_dir)
    return profiling.off_scale_values(s.whole_survey, STRING_ANSWER_COLUMNS, s.scales)


# ---------------------------------------------------------------- cleaning tab

def export_clean_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the whole clean survey (source columns plus derived scores and flags)
    as CSV part files and read the export back."""
    from canvass.sources.csv_io import read_csv, write_csv
    clean = survey_for(spark, tables_dir).whole_clean
    target = out_dir or new_output_dir(spark, "clean-csv")
    write_csv(clean, target)
    return read_csv(spark, target, clean.schema)


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every persona and city tier value in the clean survey, missing included."""
    return profiling.distinct_values(survey_for(spark, tables_dir).clean, [PERSONA, CITY_TIER])


def respondent_counts(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Clean-survey rows, segment rows and the clean survey's column count."""
    sel = DEFAULT_SELECTION if selection is None else selection
    return profiling.row_counts(survey_for(spark, tables_dir).clean, sel)


def missing_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column before and after cleaning (columns with gaps only)."""
    return profiling.null_before_after(
        survey_for(spark, tables_dir).clean_and_before, "before", [RESPONDENT, *LATEST_ORDER], latest_per_respondent)


def noise_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the activity-inconsistency flag per self-reported activity level."""
    clean = survey_for(spark, tables_dir).clean
    return profiling.flag_breakdown(clean, "q7_activity_level", "is_noise_row", NOISE_LABELS)


def outliers_by_wtp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the aspirational-outlier flag per willingness-to-pay band."""
    clean = survey_for(spark, tables_dir).clean
    return profiling.flag_breakdown(clean, "q20_willingness_to_pay", "is_wtp_outlier", OUTLIER_LABELS)


# ---------------------------------------------------------------- distributions

def _ordinal(spark, tables_dir, selection, col):
    s, seg = _seg(spark, tables_dir, selection)
    return tabulate.frequency_ordinal(seg, col, F.try_element_at(s.scales, F.lit(col)))


def age_distribution(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents per age group, in age order."""
    return _ordinal(spark, tables_dir, selection, "q1_age_group")


def income_distribution(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents per (imputed) monthly income band, in income order."""
    return _ordinal(spark, tables_dir, selection, INCOME)


def spend_distribution(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents per current fitness spend band, in spend order."""
    return _ordinal(spark, tables_dir, selection, "q19_current_fitness_spend")


def wtp_distribution(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents per willingness-to-pay band, in price order."""
    return _ordinal(spark, tables_dir, selection, "q20_willingness_to_pay")


def tech_funnel(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents per technology-adoption stage, in scale order (plain counts)."""
    return _ordinal(spark, tables_dir, selection, "q14_tech_adoption")


def activity_funnel(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents per self-reported activity level, in scale order (plain counts)."""
    return _ordinal(spark, tables_dir, selection, "q7_activity_level")


def data_comfort_distribution(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents per comfort level with sharing health data, in scale order."""
    return _ordinal(spark, tables_dir, selection, "q22_data_comfort")


def _freq(spark, tables_dir, selection, col):
    _, seg = _seg(spark, tables_dir, selection)
    return tabulate.frequency(seg, col).orderBy("rank")


def barrier_frequency(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents per biggest barrier, most common first."""
    return _freq(spark, tables_dir, selection, "q18_biggest_barrier")


def diet_frequency(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents per diet preference, most common first."""
    return _freq(spark, tables_dir, selection, "q11_diet_preference")


def goal_frequency(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents per primary fitness goal, most common first."""
    return _freq(spark, tables_dir, selection, "q5_fitness_goal")


def motivation_type_frequency(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents per motivation type, most common first."""
    return _freq(spark, tables_dir, selection, "q6_motivation_type")


def _composition(spark, tables_dir, selection, col):
    _, seg = _seg(spark, tables_dir, selection)
    return tabulate.composition(seg, col)


def city_tier_composition(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Pie slices of city tiers (share of answered rows)."""
    return _composition(spark, tables_dir, selection, CITY_TIER)


def workout_time_composition(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Pie slices of preferred workout times."""
    return _composition(spark, tables_dir, selection, "q9_workout_time")


def intent_split(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Pie slices of subscription intent."""
    return _composition(spark, tables_dir, selection, INTENT)


def persona_share(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents per persona, % of all segment rows (missing persona in the denominator)."""
    _, seg = _seg(spark, tables_dir, selection)
    return tabulate.frequency_share(seg, PERSONA, dp=1)


# ---------------------------------------------------------------- cross-tabs

def _cross_ordinal(spark, tables_dir, selection, row, col, scaled):
    s, seg = _seg(spark, tables_dir, selection)
    return tabulate.crosstab_ordinal(seg, row, col, scaled, F.try_element_at(s.scales, F.lit(scaled)))


def age_by_intent(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents per age group and intent, ages in scale order."""
    return _cross_ordinal(spark, tables_dir, selection, "q1_age_group", INTENT, "q1_age_group")


def activity_by_intent(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents per four-week activity band and intent, bands in scale order."""
    return _cross_ordinal(spark, tables_dir, selection, "q2_activity_last_4weeks", INTENT,
                          "q2_activity_last_4weeks")


def wtp_by_intent(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents per intent and willingness-to-pay band."""
    return _cross_ordinal(spark, tables_dir, selection, INTENT, "q20_willingness_to_pay",
                          "q20_willingness_to_pay")


def wtp_by_persona(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents per persona and willingness-to-pay band."""
    return _cross_ordinal(spark, tables_dir, selection, PERSONA, "q20_willingness_to_pay",
                          "q20_willingness_to_pay")


def city_by_intent(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents per city tier and intent."""
    _, seg = _seg(spark, tables_dir, selection)
    return tabulate.crosstab(seg, CITY_TIER, INTENT)


def _share(spark, tables_dir, selection, row):
    _, seg = _seg(spark, tables_dir, selection)
    return tabulate.crosstab_share(seg, row, INTENT, dp=1)


def intent_share_by_persona(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Intent mix within each persona, % of the persona."""
    return _share(spark, tables_dir, selection, PERSONA)


def intent_share_by_barrier(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Intent mix within each biggest-barrier answer."""
    return _share(spark, tables_dir, selection, "q18_biggest_barrier")


def intent_share_by_tradeoff(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Intent mix within each forced trade-off choice."""
    return _share(spark, tables_dir, selection, "q24_forced_tradeoff")


# ---------------------------------------------------------------- multi-select

def workout_totals(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents choosing each workout type, labelled, fewest first."""
    s, seg = _seg(spark, tables_dir, selection)
    return tabulate.multiselect_totals(seg, WORKOUT_PREFIX, s.labels()).orderBy("rank")


def addon_totals(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Respondents wanting each premium add-on, labelled, fewest first."""
    s, seg = _seg(spark, tables_dir, selection)
    return tabulate.multiselect_totals(seg, ADDON_PREFIX, s.labels()).orderBy("rank")


def workout_rates_by_persona(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """% of each persona choosing each workout type."""
    s, seg = _seg(spark, tables_dir, selection)
    return tabulate.multiselect_rates(seg, PERSONA, WORKOUT_PREFIX, s.labels())


def workout_heatmap_cells(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Workout rates summed per persona first word and option label."""
    rates = workout_rates_by_persona(spark, tables_dir, selection)
    short = rates.withColumn("short_persona", first_word(F.col(PERSONA)))
    return tabulate.heatmap_cells(short, "short_persona", "label", "pct", out="pct_sum")


def workout_cooccurrence(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Pairs of workout types chosen together: count, support and lift."""
    _, seg = _seg(spark, tables_dir, selection)
    return tabulate.pairwise_cooccurrence(seg, WORKOUT_PREFIX)


# ---------------------------------------------------------------- diagnostics

def correlation_matrix(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Pearson correlations of the thirteen measures, labelled, 169 rows."""
    s, seg = _seg(spark, tables_dir, selection)
    return stats.correlation_matrix(seg, CORRELATION_MEASURES, s.labels("correlation"))


def efficacy_income_sample(spark: SparkSession, tables_dir: str, selection: Selection = None,
                           n: int = 500, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` segment respondents for the efficacy-income scatter."""
    _, seg = _seg(spark, tables_dir, selection)
    cols = [RESPONDENT, "income_score", "q12_self_efficacy_score", INTENT, "wtp_score", PERSONA,
            "q5_fitness_goal", "q20_willingness_to_pay"]
    return sample_rows(seg.select(*cols), n, RESPONDENT, seed)


def _box(spark, tables_dir, selection, by, col):
    _, seg = _seg(spark, tables_dir, selection)
    return stats.box_stats(seg, by, col)


def _outliers(spark, tables_dir, selection, by, col):
    _, seg = _seg(spark, tables_dir, selection)
    return stats.box_outliers(seg, by, col)


def activity_box_by_intent(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Box statistics of the four-week activity score per intent."""
    return _box(spark, tables_dir, selection, INTENT, "activity4w_score")


def activity_outliers_by_intent(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Four-week activity scores beyond the whiskers per intent, with counts."""
    return _outliers(spark, tables_dir, selection, INTENT, "activity4w_score")


def efficacy_box_by_persona(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Box statistics of self-efficacy per persona."""
    return _box(spark, tables_dir, selection, PERSONA, "q12_self_efficacy_score")


def efficacy_outliers_by_persona(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Self-efficacy scores beyond the whiskers per persona, with counts."""
    return _outliers(spark, tables_dir, selection, PERSONA, "q12_self_efficacy_score")


def motivation_box_by_intent(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Box statistics of motivation per intent (the box inside the violin)."""
    return _box(spark, tables_dir, selection, INTENT, "q10_motivation_score")


def motivation_outliers_by_intent(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Motivation scores beyond the whiskers per intent, with counts."""
    return _outliers(spark, tables_dir, selection, INTENT, "q10_motivation_score")


def motivation_density_by_intent(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Kernel density outline of motivation per intent (the violin shape)."""
    _, seg = _seg(spark, tables_dir, selection)
    return stats.group_density(seg, INTENT, "q10_motivation_score", points=100)


def persona_summary(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Per persona: size, % interested, mean WTP score, efficacy and motivation,
    top barrier and top goal, ordered by first appearance in the clean survey.

    One aggregation over the clean survey gives both: the measures count
    segment rows only, the order all rows.
    """
    means = ["wtp_score", "q12_self_efficacy_score", "q10_motivation_score"]
    modes = ["q18_biggest_barrier", "q5_fitness_goal"]
    chosen = segment_predicate(DEFAULT_SELECTION if selection is None else selection)
    joined = tabulate.segment_summary(survey_for(spark, tables_dir).clean, PERSONA, F.col(INTENT) == "Interested", means, modes,
                                      rate_name="_share", within=chosen, first_key=RESPONDENT)
    position = F.row_number().over(Window.orderBy("first_key", PERSONA)).cast("int")
    return joined.select(
        PERSONA,
        position.alias("position"),
        "n",
        format_value(F.col("_share"), 1, "%").alias("pct_interested"),
        format_value(F.col("mean_wtp_score"), 2).alias("avg_wtp"),
        format_value(F.col("mean_q12_self_efficacy_score"), 2).alias("avg_self_efficacy"),
        format_value(F.col("mean_q10_motivation_score"), 2).alias("avg_motivation"),
        F.col("mode_q18_biggest_barrier").alias("top_barrier"),
        F.col("mode_q5_fitness_goal").alias("top_goal"),
    ).orderBy("position")


# ---------------------------------------------------------------- models

def intent_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict subscription intent (0/1/2) for held-out respondents.

    Multinomial logistic regression on income score, self-efficacy, biggest
    barrier (one-hot) and technology score, fitted on respondents whose
    id is not a multiple of 5 and scored on those that are.
    """
    from canvass.operators.models import fit_classifier, holdout_split, score
    from canvass.plans.survey import materialize
    numeric = ["income_score", "q12_self_efficacy_score", "tech_score"]
    clean = survey_for(spark, tables_dir).clean.where(F.col("intent_score").isNotNull())
    # Fitting reads its input several times; derive the features once.
    clean = materialize(clean.select(RESPONDENT, "intent_score", *numeric, "q18_biggest_barrier"))
    train, test = holdout_split(clean, RESPONDENT)
    model = fit_classifier(train, "intent_score", numeric, ["q18_biggest_barrier"])
    return score(model, test, numeric).select(
        RESPONDENT, F.col("intent_score").cast("int").alias("actual"),
        F.col("prediction").cast("int").alias("predicted"))


def wtp_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the willingness-to-pay score for held-out respondents.

    Linear regression on income score, spend score, self-efficacy and forced
    trade-off (one-hot), fitted on respondents whose id is not a multiple of 5.
    """
    from canvass.operators.models import fit_regressor, holdout_split, score
    from canvass.plans.survey import materialize
    numeric = ["income_score", "spend_score", "q12_self_efficacy_score"]
    clean = survey_for(spark, tables_dir).clean.where(F.col("wtp_score").between(1, 5))
    clean = materialize(clean.select(RESPONDENT, "wtp_score", *numeric, "q24_forced_tradeoff"))
    train, test = holdout_split(clean, RESPONDENT)
    model = fit_regressor(train, "wtp_score", numeric, ["q24_forced_tradeoff"])
    return score(model, test, numeric).select(
        RESPONDENT, F.col("wtp_score").cast("int").alias("actual"), F.col("prediction").alias("predicted"))


CLUSTER_FEATURES = ["actlvl_score", "activity4w_score", "junk_score", "tech_score", "comfort_score",
                    "wtp_score", "q10_motivation_score", "q12_self_efficacy_score"]


def persona_clustering(spark: SparkSession, tables_dir: str, selection: Selection = None, k: int = 6) -> DataFrame:
    """Six k-means clusters of segment respondents on standardised behaviour and
    attitude scores, next to their assigned persona."""
    from canvass.operators.models import kmeans_assign
    from canvass.plans.survey import materialize
    _, seg = _seg(spark, tables_dir, selection)
    rows = seg.where(F.col("q10_motivation_score").isNotNull() & F.col("q12_self_efficacy_score").isNotNull())
    rows = materialize(rows.select(RESPONDENT, PERSONA, *CLUSTER_FEATURES))
    out = kmeans_assign(rows, CLUSTER_FEATURES, k)
    return out.select(RESPONDENT, PERSONA, F.col("cluster").cast("int"))


def density_segments(spark: SparkSession, tables_dir: str, selection: Selection = None,
                     min_points: int | None = None, eps: float | None = None,
                     min_share: float = 0.0025) -> DataFrame:
    """DBSCAN segments of segment respondents on the persona-clustering features.

    A respondent is a core point when at least ``max(min_points, 0.25% of the
    rows)`` respondents lie within ``eps``; ``min_points`` defaults to twice the
    number of features and ``eps`` to the longest one-answer step after
    standardising.  Noise respondents have a null cluster.
    """
    from canvass.operators.density import dbscan
    from canvass.plans.survey import materialize
    _, seg = _seg(spark, tables_dir, selection)
    rows = seg.where(F.col("q10_motivation_score").isNotNull() & F.col("q12_self_efficacy_score").isNotNull())
    rows = materialize(rows.select(RESPONDENT, PERSONA, *CLUSTER_FEATURES))
    mp = min_points if min_points is not None else 2 * len(CLUSTER_FEATURES)
    out = dbscan(rows.select(RESPONDENT, PERSONA, *CLUSTER_FEATURES), RESPONDENT, CLUSTER_FEATURES, mp, eps,
                 min_share=min_share)
    return out.select(RESPONDENT, PERSONA, "cluster", "core")


def habit_association_rules(spark: SparkSession, tables_dir: str, selection: Selection = None,
                            min_support: float = 0.05, min_confidence: float = 0.6) -> DataFrame:
    """Association rules among workout types, add-ons, workout time, diet and
    junk-food habits; each segment respondent is one basket."""
    from canvass.operators.mining import association_rules, basket
    _, seg = _seg(spark, tables_dir, selection)
    from canvass.plans.survey import materialize
    items = basket(seg, [WORKOUT_PREFIX, ADDON_PREFIX],
                   ["q9_workout_time", "q11_diet_preference", "q13_junk_food_frequency"])
    baskets = materialize(seg.select(items.alias("items")))
    return association_rules(baskets, "items", min_support, min_confidence)


# ---------------------------------------------------------------- uploads

def _upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upload_lines")


def upload_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload's header against the expected survey columns."""
    from canvass.sources.uploads import header_check
    return header_check(_upload_lines(spark, tables_dir))


def import_csv_uploads(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Store the typed survey rows parsed from the raw lines of partner-panel uploads, and return them."""
    return stored(import_uploads(_upload_lines(spark, tables_dir)), folder or new_output_dir(spark, "uploads"))


def csv_upload_rejects(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Store the upload lines that cannot become survey rows, with the reason, and return them."""
    from canvass.sources.uploads import upload_rejects
    return stored(upload_rejects(_upload_lines(spark, tables_dir)), folder or new_output_dir(spark, "upload-rejects"))


# ---------------------------------------------------------------- field work

def _delay_micros():
    return F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("submitted_at"))


_DAY_MICROS = 86_400 * 1_000_000


def _collector_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collector_id of the survey: respondents and counts behind the quality rates.

    The quality flags depend only on raw answers, so they are evaluated on the
    survey before imputation, where the income gaps are still visible.
    """
    s = survey_for(spark, tables_dir)
    df = flag_rule(s.survey, "is_noise_row", "q7_activity_level", NOISE_ACTIVITY_LEVELS,
                   "q2_activity_last_4weeks", NOISE_FOUR_WEEK_BANDS)
    df = flag_rule(df, "is_wtp_outlier", "q20_willingness_to_pay", [OUTLIER_WTP_LEVEL],
                   "q19_current_fitness_spend", OUTLIER_SPEND_BANDS)
    return df.groupBy("collector_id").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.sum("is_noise_row").alias("_noise"),
        F.sum("is_wtp_outlier").alias("_outlier"),
        F.count_if(F.col(INCOME).isNull()).alias("_no_income"),
        F.count_if(F.col(INTENT) == "Interested").alias("_interested"),
    )


def _rates(n: str) -> list:
    return [
        percent(F.col("_noise"), F.col(n)).alias("noise_pct"),
        percent(F.col("_outlier"), F.col(n)).alias("outlier_pct"),
        percent(F.col("_no_income"), F.col(n)).alias("income_missing_pct"),
        percent(F.col("_interested"), F.col(n)).alias("interested_pct"),
    ]


def collector_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collector: respondents and rates of noise, outliers, missing income, interest.

    The survey is aggregated per collector first; only that summary meets the
    collectors table.
    """
    per = _collector_counts(spark, tables_dir)
    channels = survey_for(spark, tables_dir).collectors.select("collector_id", "channel")
    return per.join(channels, "collector_id", "left").select(
        "collector_id", "channel", "respondents", *_rates("respondents"))


def collector_channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection channel: collectors used, respondents and the quality rates.

    Respondents with no collector, or with a collector missing from the
    collectors table, form the null channel.  Built from the per-collector
    counts, so the survey is aggregated once and the rates are exact.
    """
    per = _collector_counts(spark, tables_dir)
    channels = survey_for(spark, tables_dir).collectors.select("collector_id", "channel")
    by_channel = per.join(channels, "collector_id", "left").groupBy("channel").agg(
        F.count("collector_id").alias("collectors"),
        F.sum("respondents").alias("respondents"),
        *[F.sum(c).alias(c) for c in ["_noise", "_outlier", "_no_income", "_interested"]],
    )
    return by_channel.select("channel", "collectors", "respondents", *_rates("respondents"))


def daily_submissions_by_collector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted submissions per UTC submission day and collector."""
    acc = survey_for(spark, tables_dir).accepted
    return acc.groupBy(utc_date("submitted_at").alias("day"), "collector_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.countDistinct(RESPONDENT).alias("respondents"),
        F.count_if(_delay_micros() > F.lit(_DAY_MICROS)).alias("late_rows"),
    )


def monthly_intent_trend(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Intent mix per UTC month of submission, % of the month's respondents."""
    _, seg = _seg(spark, tables_dir, selection)
    counts = seg.groupBy(utc_month("submitted_at").alias("month"), INTENT).agg(F.count(F.lit(1)).alias("n"))
    month_total = F.sum("n").over(Window.partitionBy("month"))
    return counts.withColumn("pct", percent(F.col("n"), month_total, 1))


def duplicate_submission_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents with several accepted submissions, and the one the survey keeps."""
    acc = survey_for(spark, tables_dir).accepted
    latest = F.max(F.struct("submitted_at", "received_at", "response_id"))
    per = acc.groupBy(RESPONDENT).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"),
        latest["response_id"].alias("kept_response_id"),
    )
    return per.where(F.col("submissions") >= 2)


LATE_BANDS = [
    ("negative", None, 0),
    ("under_1m", 0, 60),
    ("1m_to_1h", 60, 3_600),
    ("1h_to_1d", 3_600, 86_400),
    ("1d_to_7d", 86_400, 7 * 86_400),
    ("over_7d", 7 * 86_400, None),
]


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows per delay band between client submission and server receipt."""
    acc = survey_for(spark, tables_dir).accepted
    d = _delay_micros()
    band = None
    for name, lo, hi in LATE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (d >= F.lit(lo * 1_000_000))
        if hi is not None:
            cond = cond & (d < F.lit(hi * 1_000_000))
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    counts = acc.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def approx_distinct_respondents_by_collector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct respondents per collector (1% standard error)."""
    acc = accepted_rows(survey_for(spark, tables_dir).raw)
    return stats.approx_distinct(acc, "collector_id", RESPONDENT, "approx_respondents", rsd=0.01)


def approx_lag_quantiles_by_collector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based p50, p90 and p99 of arrival delay (seconds) per collector."""
    acc = survey_for(spark, tables_dir).accepted
    delay = _delay_micros() / F.lit(1_000_000.0)
    out = stats.approx_quantiles(acc, "collector_id", delay, [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return out.drop("n")


def approx_duration_quartiles_by_persona(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Sketch-based quartiles of completion time per persona in the segment."""
    _, seg = _seg(spark, tables_dir, selection)
    seg = seg.where(F.col(PERSONA).isNotNull())
    return stats.approx_quantiles(seg, PERSONA, "duration_sec", [0.25, 0.5, 0.75], ["q1", "median", "q3"])


