"""Analyses on rows worked out by hand, and the laws they must keep on the survey tables."""

import datetime

import pytest
from pyspark.sql import functions as F

from canvass.operators.changes import answers_at, change_log, turnover
from canvass.operators.inference import association, capped_means, cube_totals, weighted_shares
from canvass.operators.standardise import listed_forms, standardise
from canvass.plans.survey import Survey
from tests.oracle import rows_of

DAY = [datetime.datetime(2026, 1, d) for d in range(1, 10)]


def test_change_log_and_earlier_states(spark):
    # Respondent 1 answers three times, with a redelivered copy; 2 repeats the same answers; 3 answers once.
    rows = [
        (1, DAY[0], DAY[0], 10, "a", 3), (1, DAY[2], DAY[2], 11, None, 3), (1, DAY[2], DAY[2], 11, None, 3),
        (1, DAY[2], DAY[3], 9, "A", None), (2, DAY[1], DAY[1], 20, "b", None), (2, DAY[4], DAY[4], 21, "b", None),
        (3, DAY[1], DAY[1], 30, None, 1),
    ]
    given = spark.createDataFrame(
        rows, "respondent_id long, submitted_at timestamp, received_at timestamp, response_id long, x string, y int")
    log = change_log(given, ["x", "y"])
    found = log.select("respondent_id", "response_id", "column_name", "old_value", "new_value")
    assert rows_of(found) == sorted([(1, 11, "x", "a", None), (1, 9, "x", None, "A"), (1, 9, "y", "3", None)], key=repr)
    state = lambda moment: rows_of(answers_at(given, log, moment, ["x", "y"]))
    assert state(None) == [(1, "A", None), (2, "b", None), (3, None, 1)]
    assert state(DAY[1]) == [(1, "a", 3), (2, "b", None), (3, None, 1)]
    assert state(DAY[0]) == [(1, "a", 3)]


def test_replaying_all_changes_gives_the_survey(spark, data_root):
    survey = Survey(spark, f"{data_root}/odd")
    now = answers_at(survey.accepted, change_log(survey.accepted))
    assert rows_of(now) == rows_of(survey.survey, now.columns)


def test_cube_tells_null_from_subtotal(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", "x", 2), (None, "x", 4)], "p string, q string, n int")
    found = cube_totals(df, {"p": "by_p", "q": "by_q"}, [F.sum("n").alias("n")])
    assert rows_of(found) == sorted([
        (True, True, "a", None, 1), (True, True, "a", "x", 2), (True, True, None, "x", 4),
        (True, False, "a", None, 3), (True, False, None, None, 4), (False, True, None, None, 1), (False, True, None, "x", 6),
        (False, False, None, None, 7),
    ], key=repr)


def test_association_by_hand(spark):
    # Table of `split`: a has 6 yes and 2 no, b has 2 yes and 6 no, so every expected count is 4 and chi-square 4.
    # Table of `gap`: c has 8 yes and 0 no, d has 0 yes and 4 no: a perfect association of 12 rows.
    rows = [("a", "c", "yes", "k")] * 6 + [("a", "d", "no", "k")] * 2 + [("b", "c", "yes", "k")] * 2
    rows += [("b", "d", "no", "k")] * 2 + [("b", None, "no", "k")] * 4
    df = spark.createDataFrame([(*r, None) for r in rows], "split string, gap string, t string, same string, none string")
    found = {r["question"]: tuple(r)[1:] for r in association(df, ["split", "gap", "same", "none"], "t").collect()}
    assert found["split"] == (16, pytest.approx(4), 1, pytest.approx(0.5), 2)
    assert found["gap"] == (12, pytest.approx(12), 1, pytest.approx(1), 1)
    assert found["same"] == (16, 0.0, 0, None, 4) and found["none"] == (0, 0.0, 0, None, 3)


def test_population_shares_ignore_how_many_were_asked(spark):
    # Group a (share 25) says x, x, y, -; group b (share 75) says y; z is no known group.
    rows = [("a", "x"), ("a", "x"), ("a", "y"), ("a", None), ("b", "y"), ("z", "x"), (None, "x")]
    for times in (1, 2):
        many = [r for r in rows for _ in range(times if r[0] == "a" else 1)]
        df = spark.createDataFrame(many, "g string, q string")
        found = {r["value"]: tuple(r)[2:] for r in weighted_shares(df, ["q"], "g", {"a": 25.0, "b": 75.0}).collect()}
        # Answered weight: 12.5 for x; 6.25 + 75 for y.
        assert found["x"] == (2 * times, pytest.approx(200 * times / (3 * times + 1)), pytest.approx(100 * 12.5 / 93.75))
        assert found["y"][2] == pytest.approx(100 * 81.25 / 93.75)


def test_capped_means_with_ties_at_the_cap(spark):
    # 20 rows: 18 score 1 and two score 5. Only 90 % score 1, so the cap is 5. With one row more of score 1 of 21 it stays 5;
    # in group h 19 of 20 score 2, which is exactly 95 %.
    rows = [("g", 1, 0)] * 18 + [("g", 5, 1)] * 2 + [("h", 2, 0)] * 19 + [("h", 6, 1)] + [("o", 4, 1), (None, 3, 0)]
    df = spark.createDataFrame(rows, "g string, s int, o int")
    found = {r["g"]: tuple(r)[1:] for r in capped_means(df, "g", "s", "o").collect()}
    assert found == {"g": (20, 2, 1.4, 1.0, 5, 1.4), "h": (20, 1, 2.2, 2.0, 2, 2.0), "o": (1, 1, 4.0, None, 4, 4.0)}


def test_standardising_repairs_listed_values_only(spark):
    listed = spark.createDataFrame([("q", "Tier 2"), ("q", "low"), ("q", "Low"), ("r", "É x")], "question string, level string")
    # Made-up answers with stray spaces and other cases.
    given = [(" tier 2\r\n", "É X"), ("Tier 2", "é x"), ("LOW", "É x"), ("Low", None), ("tier  2", " É x"), ("Other", "")]
    df = spark.createDataFrame(given, "q string, r string")
    once = standardise(df, listed_forms(listed), ["q", "r"])
    want = [("Tier 2", "É x", 2), ("Tier 2", "é x", 0), ("low", "É x", 1), ("Low", None, 0), ("tier  2", " É x", 0), ("Other", "", 0)]
    assert [tuple(r) for r in once.collect()] == want
    again = standardise(once.drop("n_repaired"), listed_forms(listed), ["q", "r"])
    assert [tuple(r) for r in again.collect()] == [(*r[:2], 0) for r in want]


def test_turnover_by_hand(spark):
    # 1 goes from no to yes and back, 2 from no to yes in two days, 3 answers once, 4 twice at the same time.
    rows = [(1, 0, "no"), (1, 1, "yes"), (1, 4, "no"), (2, 1, "no"), (2, 3, "yes"), (3, 2, "no"), (4, 2, "no"), (4, 2, "yes"), (5, 0, "yes"), (5, 1, "yes")]
    df = spark.createDataFrame([(i, DAY[d], d, a) for i, d, a in rows], "id long, at timestamp, n int, answer string")
    found = turnover(df, "answer", "id", ["at", "n"])
    assert rows_of(found) == sorted([("no", "no", 1, 50.0, 4.0), ("no", "yes", 1, 50.0, 2.0), ("yes", "yes", 1, 100.0, 1.0)], key=repr)
