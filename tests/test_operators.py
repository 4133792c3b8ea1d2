"""Edge cases of the operators on small rows built here."""

import importlib
import math

import pytest
from pyspark.sql import functions as F

from canvass.codebook import scale_positions
from canvass.functions.scalar import first_word, percent
from canvass.operators import  tabulate
from canvass.operators.clean import encode_ordinal, encode_target, impute_group_mode
from canvass.operators.ingest import collapse_whole_copies, latest_whole_rows, may_repeat, merge_latest, null_missing_tokens, reject_reason
from canvass.operators.selection import filter_segments, sample_rows, top_k
from canvass.plans import reports
from canvass.sources.tables import read_responses


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_mode_tie_goes_to_smaller_text(spark):
    df = _df(spark, [("T", "Below 25000"), ("T", "25000-50000"), ("T", None)], "tier string, inc string")
    out = {r.inc for r in impute_group_mode(df, "inc", "tier", "50000-100000").collect()}
    assert out == {"Below 25000", "25000-50000"}
    filled = [r.inc for r in impute_group_mode(df, "inc", "tier", "50000-100000").collect()]
    assert filled.count("25000-50000") == 2


def test_unanswered_and_null_tier_get_fallback(spark):
    df = _df(spark, [("T", None), (None, "Above 200000"), (None, None)], "tier string, inc string")
    got = sorted((r.tier or "", r.inc) for r in impute_group_mode(df, "inc", "tier", "50000-100000").collect())
    assert got == [("", "50000-100000"), ("", "Above 200000"), ("T", "50000-100000")]


def test_scores_and_target(spark):
    df = _df(spark, [("0", "Interested"), ("5000+", "Maybe"), ("other", None), (None, "Undecided")],
             "spend string, intent string")
    levels = ["0", "1-500", "501-1500", "1501-3000", "3001-5000", "5000+"]
    scales = scale_positions(_df(spark, [("spend", v, i) for i, v in enumerate(levels, 1)], "question string, level string, position int"))
    out = encode_target(encode_ordinal(df, {"s": "spend"}, scales), "intent", "t",
                        {"Not Interested": 0, "Undecided": 1, "Interested": 2})
    assert [(r.s, r.t) for r in out.collect()] == [(1, 2), (6, None), (0, None), (0, 1)]


def test_missing_tokens_are_exact(spark):
    # Made-up answers: tokens, near-tokens and ordinary text.
    vals = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
            "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null", " NA", "na", "  ", "Metro "]
    df = _df(spark, [(v,) for v in vals], "persona_label string")
    got = [r.persona_label for r in null_missing_tokens(df, ["persona_label"]).collect()]
    assert got[:19] == [None] * 19
    assert got[19:] == [" NA", "na", "  ", "Metro "]


def test_rounding_halves(spark):
    df = _df(spark, [(1, 16), (3, 16), (1, 8)], "n long, t long")
    assert [r.p for r in df.select(percent("n", "t", 1).alias("p")).collect()] == [6.2, 18.8, 12.5]


def test_top_k_tie_by_key(spark):
    df = _df(spark, [("b", 5), ("a", 5)], "k string, n long")
    assert [r.k for r in top_k(df, "n", "k", 1).collect()] == ["a"]


def test_share_denominators(spark):
    df = _df(spark, [("a",), ("a",), ("b",), (None,)], "c string")
    share = {r.c: r.pct for r in tabulate.frequency_share(df, "c").collect()}
    assert share == {"a": 50.0, "b": 25.0}
    comp = {r.c: r.share for r in tabulate.composition(df, "c").collect()}
    assert comp == pytest.approx({"a": 2 / 3, "b": 1 / 3})


def test_off_scale_value_keeps_its_row(spark):
    df = _df(spark, [("z",), ("b",), ("a",)], "c string")
    got = [(r.c, r.position) for r in tabulate.frequency_ordinal(df, "c", ["b", "a"]).collect()]
    assert got == [("b", 1), ("a", 2), ("z", None)]


def test_shared_first_word_adds_rates(spark):
    df = _df(spark, [("X one", "L", 50.0), ("X two", "L", 100.0), (" Y", "L", 1.0)], "p string, label string, pct double")
    short = df.withColumn("s", first_word(F.col("p")))
    got = {r.s: r.pct_sum for r in tabulate.heatmap_cells(short, "s", "label", "pct").collect()}
    assert got == {"X": 150.0, "Y": 1.0}


def test_short_sample_and_repeatability(spark):
    df = _df(spark, [(1,), (2,), (3,)], "id long")
    assert sorted(r.id for r in sample_rows(df, 500, "id", 42).collect()) == [1, 2, 3]
    big = spark.range(1000).withColumnRenamed("id", "rid")
    a = [r.rid for r in sample_rows(big, 10, "rid", 42).collect()]
    assert a == [r.rid for r in sample_rows(big.repartition(7), 10, "rid", 42).collect()]
    assert len(a) == 10


def test_selection_rules(spark):
    df = _df(spark, [("a", 1), ("b", 1), (None, 0)], "p string, q8_workout_x int")
    assert filter_segments(df, {"p": []}).count() == 0
    assert sorted((r.p or "") for r in filter_segments(df, {"p": ["a", None]}).collect()) == ["", "a"]
    assert filter_segments(df, {"p": None}).count() == 3
    empty = filter_segments(df, {"p": []})
    totals = tabulate.multiselect_totals(empty, "q8_workout_", {"q8_workout_x": "X"}).collect()
    assert [(r.column_name, r.label, r.n, r.rank) for r in totals] == [("q8_workout_x", "X", 0, 1)]


def test_cooccurrence_counts_nulls_as_not_chosen(spark):
    df = _df(spark, [(1, 1), (1, None), (0, 1), (None, None)], "q8_workout_a int, q8_workout_b int")
    (r,) = tabulate.pairwise_cooccurrence(df, "q8_workout_").collect()
    assert (r.option_a, r.option_b, r.both) == ("q8_workout_a", "q8_workout_b", 1)
    assert r.support == 0.25 and r.lift == pytest.approx(0.25 / (0.5 * 0.5))


def test_reject_reason_order(spark):
    import datetime
    ts = datetime.datetime(2026, 1, 1)
    df = _df(spark, [(None, None, 9, 7), (1, None, 9, 7), (1, ts, 9, 7), (1, ts, 3, 7), (1, ts, None, None)],
             "respondent_id long, submitted_at timestamp, q10 int, q8_workout_x int")
    got = [r.reason for r in df.select(reject_reason(["q10"], ["q8_workout_x"]).alias("reason")).collect()]
    assert got == ["no_respondent", "no_submit_time", "rating_out_of_range", "flag_not_binary", None]


def test_merge_is_order_free_and_idempotent(spark, data_root):
    from canvass.operators.ingest import accepted_rows, latest_response_per_respondent
    acc = accepted_rows(read_responses(spark, f"{data_root}/odd"))
    a, b = acc.randomSplit([0.5, 0.5], seed=7)
    one = latest_response_per_respondent(acc)
    ab = merge_latest(latest_response_per_respondent(a), b)
    ba = merge_latest(latest_response_per_respondent(b), a)
    again = merge_latest(one, acc)
    key = ["respondent_id", "response_id"]
    want = sorted(tuple(r) for r in one.select(*key).collect())
    for df in (ab, ba, again):
        assert sorted(tuple(r) for r in df.select(*key).collect()) == want


def test_clean_keeps_rows_and_fills_gaps(spark, data_root):
    from canvass.plans.survey import Survey
    s = Survey(spark, f"{data_root}/odd")
    clean = s.clean
    assert clean.count() == s.survey.count()
    assert len(clean.columns) == 65
    gaps = clean.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in clean.columns
                       if c == "q4_monthly_income" or c.startswith("q16_health_")]).first()
    assert all(v == 0 for v in gaps)
    assert math.isclose(clean.agg(F.min("health_condition_count")).first()[0], 0)


def test_unlisted_answers_come_last_by_the_other_column(spark):
    df = _df(spark, [("z", "a"), ("y", "b"), ("x", "b"), ("low", "b"), ("top", "a"), ("low", "a")], "scale string, other string")
    for levels in (["low", "top"], F.create_map(F.lit("low"), F.lit(1), F.lit("top"), F.lit(2))):
        got = [tuple(r) for r in tabulate.crosstab_ordinal(df, "scale", "other", "scale", levels).collect()]
        assert got == [("low", "a", 1, 1), ("low", "b", 1, 1), ("top", "a", 1, 2), ("z", "a", 1, None), ("x", "b", 1, None), ("y", "b", 1, None)]


def test_summary_of_a_segment_ordered_by_all_rows(spark):
    # Persona a: the segment holds ids 5 and 7; its first row, 1, lies outside. c has no segment row.
    rows = [("a", 1, 9, "x", False), ("a", 5, 2, "y", True), ("a", 7, None, "x", True), ("b", 3, 4, None, True), ("c", 2, 1, "x", False), (None, 0, 1, "x", True)]
    df = _df(spark, rows, "p string, id long, v int, m string, inside boolean")
    got = tabulate.segment_summary(df, "p", F.col("v") == 2, ["v"], ["m"], within=F.col("inside"), first_key="id")
    assert sorted(map(tuple, got.collect())) == [("a", 2, 50.0, 2.0, "x", 1), ("b", 1, 0.0, 4.0, None, 3)]


@pytest.mark.parametrize("report", ["persona_summary", "missing_before_after", "age_distribution"])
def test_one_scan_of_the_responses(spark, data_root, report):
    from canvass.plans import reports
    df = getattr(reports, report)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("responses.parquet") == 1


def test_only_rows_whose_key_may_repeat_are_sorted(spark):
    rows = spark.range(3000).selectExpr("if(id < 2900, id, id - 50) key", "id n").union(spark.sql("select null, 1L union all select null, 2L"))
    marked = rows.select("key", "n", may_repeat(rows, "key").alias("several")).collect()
    repeated = {r["key"] for r in marked if r["several"]}
    assert repeated >= {None, *range(2850, 2900)} and len(repeated) < 100
    latest = {r["key"]: r["n"] for r in latest_whole_rows(rows, "key", ["n"]).collect()}
    expected = {}
    for r in marked:
        expected[r["key"]] = max(r["n"], expected.get(r["key"], -1))
    assert latest == expected and latest_whole_rows(rows, "key", ["n"]).count() == len(expected)


def test_copies_of_whole_rows_collapse(spark):
    rows = spark.range(1000).selectExpr("id % 990 response_id", "timestamp_seconds(id % 990) received_at", "timestamp_seconds(0) submitted_at")
    once = collapse_whole_copies(rows)
    assert sorted(r.response_id for r in once.collect()) == list(range(990))
    assert "getbit" in once._jdf.queryExecution().optimizedPlan().toString()
