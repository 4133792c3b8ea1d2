import math
import struct
from collections import Counter

import xxhash

from canvass.llm.mixing import mix, poisson_table, repetition_rates
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, copy int"


def test_poisson_table_is_the_distribution_function(spark):
    means = [0.01, 1.0, 7.5, 16.0]
    rows = spark.createDataFrame([(m,) for m in means], "m double").select("m", poisson_table(F.col("m")).alias("sums")).collect()
    for r in rows:
        want, p = 0.0, math.exp(-r["m"])
        for k, got in enumerate(r["sums"]):
            want += p
            assert math.isclose(got, want, rel_tol=1e-12)
            p *= r["m"] / (k + 1)
        assert got > 1 - 1e-12


def test_shares_and_counts_follow_the_weights(spark):
    rows = [(i, "ten chars.", "big" if i % 10 else None, 7) for i in range(8000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix(docs, {"big": 1, None: 3}, seed=4)
    assert mixed.columns == ["doc_id", "text", "source", "copy", "copy_"]
    found = mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("docs")).collect()
    counts = {r["source"]: r for r in found}
    for source, size, rate in (("big", 7200, 2000 / 7200), (None, 800, 6000 / 800)):
        assert abs(counts[source]["n"] - size * rate) < 5 * math.sqrt(size * rate)
        assert abs(counts[source]["docs"] - size * (1 - math.exp(-rate))) < 5 * math.sqrt(size)
    again = mix(docs.repartition(7), {"big": 1, None: 3}, seed=4)
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()


def test_high_rates_are_split(spark):
    docs = spark.createDataFrame([(i, "x", "rare" if i < 20 else "big", None) for i in range(4000)], SCHEMA)
    n = mix(docs, {"rare": 1}, total_chars=4000).count()
    assert abs(n - 4000) < 5 * math.sqrt(4000)


def test_default_weight_and_odd_rows(spark):
    rows = [(1, "aaaa", "s", 1), (2, None, "void", 1), (3, "", None, 1), (None, "b", "t", 1), (None, "b", "t", 1)]
    rates = {r["source"]: r for r in repetition_rates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert rates["void"]["rate"] == rates[None]["rate"] == 0
    assert math.isclose(rates["s"]["target_share"], 2 / (2 + math.sqrt(2)))
    mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0


def times_taken(doc_id, text, rate, seed):
    """How often a document is taken: the Poisson quantile of its own random number, added up over parts of mean 16 at most."""
    signed = lambda h: struct.pack("<Q", h)
    mark = xxhash.xxh64_intdigest(text.encode(), 42)
    parts = math.ceil(rate / 16)
    total = 0
    for part in range(1, parts + 1):
        h = xxhash.xxh64_intdigest(struct.pack("<q", doc_id), 42)
        for value in (signed(mark), struct.pack("<i", seed), struct.pack("<i", part)):
            h = xxhash.xxh64_intdigest(value, h)
        chance, k = (h >> 11) / 2**53, 0
        p = below = math.exp(-rate / parts)
        while below <= chance:
            k += 1
            p *= rate / parts / k
            below += p
        total += k
    return total


def test_every_document_is_taken_as_often_as_a_plain_count_says(spark):
    rows = [(i, "word " * (i % 7 + 1), "big" if i % 5 else "small", i) for i in range(600)]
    rows += [(9000, "x" * 50, None, 1), (9000, "y" * 50, None, 1), (9001, "é" * 50, "tiny", 1)]
    chars = Counter()
    for _, text, source, _ in rows:
        chars[source] += len(text)
    for weights, seed in ((None, 3), ({"big": 10, None: 5, "tiny": 2}, 4)):
        weight = {s: math.sqrt(n) if weights is None else weights.get(s, 0) for s, n in chars.items()}
        total = sum(n for s, n in chars.items() if weight[s])
        rate = {s: weight[s] / sum(weight.values()) * total / n for s, n in chars.items()}
        expected = {(i, t): n for i, t, s, _ in rows if rate[s] and (n := times_taken(i, t, rate[s], seed))}
        taken = mix(spark.createDataFrame(rows, SCHEMA), weights, seed).select("doc_id", "text", "copy_").collect()
        assert Counter((r["doc_id"], r["text"]) for r in taken) == expected
        assert {tuple(r) for r in taken} == {(*key, k) for key, n in expected.items() for k in range(n)}
        assert len(expected) > 100 and (weights is None or max(rate.values()) > 16)
