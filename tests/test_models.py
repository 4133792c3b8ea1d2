"""Models and rule mining: held-out quality bars, k-means fixed point, brute-force rules."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from canvass.plans import reports
from canvass.plans.survey import Survey


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_classifier_beats_majority(spark, tables):
    p = reports.intent_classifier(spark, tables).toPandas()
    clean = Survey(spark, tables).clean.where(F.col("intent_score").isNotNull())
    train = clean.where(F.pmod("respondent_id", F.lit(5)) != 0).groupBy("intent_score").count().toPandas()
    majority = train["count"].max() / train["count"].sum()
    assert set(p.predicted) <= {0, 1, 2}
    assert (p.actual == p.predicted).mean() >= majority + 0.05
    assert (p.respondent_id % 5 == 0).all()


def test_regression_beats_mean(spark, tables):
    r = reports.wtp_regression(spark, tables).toPandas()
    clean = Survey(spark, tables).clean.where(F.col("wtp_score").between(1, 5))
    mean = clean.where(F.pmod("respondent_id", F.lit(5)) != 0).agg(F.avg("wtp_score")).first()[0]
    rmse = math.sqrt(((r.actual - r.predicted) ** 2).mean())
    base = math.sqrt(((r.actual - mean) ** 2).mean())
    assert rmse <= 0.95 * base


def test_clusters_are_a_fixed_point(spark, tables):
    out = reports.persona_clustering(spark, tables).toPandas()
    seg = Survey(spark, tables).segment().where(
        F.col("q10_motivation_score").isNotNull() & F.col("q12_self_efficacy_score").isNotNull())
    feats = seg.select("respondent_id", *reports.CLUSTER_FEATURES).toPandas().set_index("respondent_id")
    assert len(out) == len(feats)
    x = feats.loc[out.respondent_id].to_numpy(dtype=float)
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    labels = out.cluster.to_numpy()
    assert set(labels) == set(range(6))
    centroids = np.stack([x[labels == k].mean(axis=0) for k in range(6)])
    d = ((x[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert (own <= d.min(axis=1) * (1 + 1e-9) + 1e-12).all()


def _brute_rules(baskets, min_support, min_confidence):
    n = len(baskets)
    sets = [frozenset(b) for b in baskets]
    items = sorted({i for b in sets for i in b})
    freq = {}
    level = [frozenset([i]) for i in items]
    while level:
        counted = {s: sum(1 for b in sets if s <= b) for s in level}
        keep = {s: c for s, c in counted.items() if c >= min_support * n - 1e-9}
        freq.update(keep)
        nxt = set()
        for a, b in itertools.combinations(keep, 2):
            u = a | b
            if len(u) == len(a) + 1:
                nxt.add(u)
        level = list(nxt)
    rules = {}
    for s, c in freq.items():
        if len(s) < 2:
            continue
        for y in s:
            x = s - {y}
            conf = c / freq[x]
            if conf >= min_confidence - 1e-12:
                rules[(tuple(sorted(x)), y)] = (c / n, conf, conf / (freq[frozenset([y])] / n))
    return rules
