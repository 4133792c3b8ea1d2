"""Pairs of similar interviews, telling words, price demand and the anonymised release, on rows worked out by hand."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from canvass.operators.inference import price_demand
from canvass.operators.keywords import telling_words
from canvass.operators.release import mark_small_groups
from tests.oracle import rows_of


def test_telling_words(spark):
    # Comments made up for the test.
    rows = [
        ("yes", "Great GREAT price!"), ("yes", "great, 24 7"), ("no", "price Élan x2"), ("no", "great"), ("no", "12 !"), ("no", None),
        ("other", "great"), (None, "great"),
    ]
    found = telling_words(spark.createDataFrame(rows, "g string, t string"), "t", "g", ["yes", "no"])
    got = {(r.word, r.g): (r.n, r.pct, r.z) for r in found.collect()}
    assert set(got) == {("great", "yes"), ("great", "no"), ("price", "yes"), ("price", "no"), ("élan", "no"), ("x2", "no")}
    # great: used by 2 of 2 and by 1 of 2, so z = (2*1 - 1*0) * sqrt(4 / (3*1*2*2)).
    assert got["great", "yes"] == (2, 100.0, pytest.approx(2 * (4 / 12) ** 0.5))
    assert got["great", "no"] == (1, 50.0, pytest.approx(-2 * (4 / 12) ** 0.5))
    assert got["price", "yes"] == (1, 50.0, 0.0)


def test_a_word_that_everybody_uses_has_no_score(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "X")], "g string, t string")
    assert rows_of(telling_words(df, "t", "g", ["a", "b"])) == [("x", "a", 1, 100.0, None), ("x", "b", 1, 100.0, None)]
    assert telling_words(df.limit(0), "t", "g", ["a", "b"]).count() == 0


def test_price_demand(spark):
    # Group p is 3/4 of the population but a third of the rows.
    rows = [("p", "high", True), ("p", "low", True), ("q", "high", False), ("q", "low", True), ("q", "none", True), ("q", None, True),
            ("other", "high", True), (None, "high", True)]
    df = spark.createDataFrame(rows, "g string, pays string, buys boolean")
    demand = lambda d: {(r.price, r.g): tuple(r)[2:] for r in price_demand(
        d, {10: ["low", "high"], 20: ["high"]}, "pays", F.col("buys"), "g", {"p": 75.0, "q": 25.0}).collect()}
    assert demand(df) == {
        (10, "p"): (2, 100.0, 100.0, 10000.0), (20, "p"): (2, 50.0, 50.0, 10000.0),
        (10, "q"): (4, 50.0, 25.0, 2500.0), (20, "q"): (4, 25.0, 0.0, 0.0),
        (10, None): (6, 87.5, 81.25, 8125.0), (20, None): (6, 43.75, 37.5, 7500.0),
    }
    doubled = demand(df.union(df.where("g = 'p'")))
    assert {k: v[1:] for k, v in doubled.items()} == {k: v[1:] for k, v in demand(df).items()}


def test_small_groups_are_marked_whole(spark):
    rows = [(1, "a", None), (2, "a", None), (3, "a", "x"), (4, None, None), (5, None, None), (6, "A", None)]
    marked = mark_small_groups(spark.createDataFrame(rows, "id int, p string, q string"), ["p", "q"], 2)
    assert {r.id for r in marked.where("withheld").collect()} == {3, 6} and marked.count() == 6
