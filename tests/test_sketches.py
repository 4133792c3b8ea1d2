"""Sketch-based reports stay within their stated error of the exact answer."""

import math

import numpy as np
import pytest

from canvass.plans import reports
from canvass.plans.survey import Survey


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _rank_ok(values: np.ndarray, reported: float, p: float) -> bool:
    """The reported value is one whose 1-based rank is within 0.01 n of ceil(p n)."""
    v = np.sort(values)
    n = len(v)
    target = math.ceil(p * n)
    lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
    return bool(np.any(v[lo - 1:hi] == reported))


def test_distinct_respondents_within_5_percent(spark, tables):
    got = {r.collector_id: r.approx_respondents
           for r in reports.approx_distinct_respondents_by_collector(spark, tables).collect()}
    acc = Survey(spark, tables).accepted.select("collector_id", "respondent_id").toPandas()
    exact = acc.groupby("collector_id", dropna=False)["respondent_id"].nunique()
    exact_by_key = {(None if isinstance(k, float) and math.isnan(k) else int(k)): v for k, v in exact.items()}
    assert set(got) == set(exact_by_key)
    for k, e in exact_by_key.items():
        assert abs(got[k] - e) <= 0.05 * e


def test_lag_quantiles_rank_error(spark, tables):
    got = reports.approx_lag_quantiles_by_collector(spark, tables).collect()
    acc = Survey(spark, tables).accepted.selectExpr(
        "collector_id", "(unix_micros(received_at) - unix_micros(submitted_at)) / 1e6 AS d").toPandas()
    for r in got:
        grp = acc[acc.collector_id.isna()] if r.collector_id is None else acc[acc.collector_id == r.collector_id]
        for p, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(grp.d.to_numpy(), v, p)


def test_duration_quartiles_rank_error(spark, tables):
    got = reports.approx_duration_quartiles_by_persona(spark, tables).collect()
    seg = Survey(spark, tables).segment().select("persona_label", "duration_sec").toPandas().dropna()
    assert {r.persona_label for r in got} == set(seg.persona_label)
    for r in got:
        vals = seg[seg.persona_label == r.persona_label].duration_sec.to_numpy()
        assert r.n == len(vals)
        for p, v in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            assert _rank_ok(vals, v, p)
