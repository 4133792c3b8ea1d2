"""Document quality from compressed sizes.

Two zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad. A text is compressed with each, and the difference of
the sizes per byte says which kind it resembles. A logistic curve fitted on
other labelled texts turns that difference into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import whole_text


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and calibration; `slope` 0 gives every text the same score."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float
    level: int = 3
    block_bytes: int = 1024


@lru_cache(maxsize=4)
def _compressors(good: bytes, bad: bytes, level: int) -> tuple[zstandard.ZstdCompressor, ...]:
    return tuple(
        zstandard.ZstdCompressor(
            level=level, dict_data=zstandard.ZstdCompressionDict(d) if d else None,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        for d in (good, bad)
    )


def size_difference(text: str, model: QualityModel) -> float:
    """Bytes the bad dictionary needs beyond the good one, per byte of the whole text; 0 for an empty text.

    The text is compressed in blocks, so that a long text is judged by the
    dictionaries throughout and not by its own beginning.
    """
    good, bad = _compressors(model.good, model.bad, model.level)
    data = text.encode("utf-8", "surrogatepass")
    more = 0
    for i in range(0, len(data), model.block_bytes):
        block = data[i : i + model.block_bytes]
        more += len(bad.compress(block)) - len(good.compress(block))
    return more / (len(data) + 16)


def _dictionary(texts: list[str], size: int, level: int) -> bytes:
    """A trained dictionary, or the raw text where there is too little to train on."""
    samples = [t[i : i + 1024].encode("utf-8", "surrogatepass") for t in texts for i in range(0, len(t), 1024)]
    try:
        return zstandard.train_dictionary(size, samples, level=level).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic fit, lightly regularised, by Newton steps."""
    scale = float(np.std(x)) or 1.0
    design = np.column_stack([x / scale, np.ones_like(x)])
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        gradient = design.T @ (weight * (p - y)) + 1e-3 * theta
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        theta -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(theta[0] / scale), float(theta[1])


def fit(
    docs: DataFrame, labels: DataFrame, sample_docs: int = 1000, sample_chars: int = 8192,
    dictionary_bytes: int = 112_640, level: int = 3,
) -> QualityModel:
    """Learn from at most `sample_docs` documents of each label.

    `labels` holds doc_id and quality (1 good, 0 bad; anything else is
    ignored). The documents are chosen by a hash of their id, and a stretch of
    up to `sample_chars` characters, at a place chosen by the same hash, is
    taken from each. Two thirds build the dictionaries, one third calibrates
    with the share of each label among all labels. With labels of one kind
    only, or none, every text gets the same score.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    sizes = {r["quality"]: r["n"] for r in known.groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return QualityModel(b"", b"", 0.0, -4.0 if 0 in sizes else 4.0, level)
    order = F.xxhash64("doc_id", F.lit(7))
    picked = None
    for quality in (0, 1):
        part = known.where(F.col("quality") == quality).distinct().orderBy(order, "doc_id").limit(sample_docs)
        picked = part if picked is None else picked.union(part)
    texts = docs.select(F.col("doc_id").alias("id"), whole_text().alias("text")).join(
        F.broadcast(picked), F.col("id") == F.col("doc_id")
    )
    start = F.pmod(order, F.greatest(F.lit(1), F.char_length("text") - sample_chars)).cast("int") + 1
    rows = texts.select(
        "doc_id", "quality", F.substring(F.col("text"), start, F.lit(sample_chars)).alias("text")
    ).collect()
    rows = sorted({(r["doc_id"], r["quality"], r["text"]) for r in rows})
    learn = {q: [t for i, (_, k, t) in enumerate(rows) if k == q and i % 3] for q in (0, 1)}
    judge = [(k, t) for i, (_, k, t) in enumerate(rows) if i % 3 == 0]
    good, bad = (_dictionary(learn[q], dictionary_bytes, level) for q in (1, 0))
    model = QualityModel(good, bad, 0.0, 0.0, level)
    y = np.array([k for k, _ in judge], dtype=float)
    x = np.array([size_difference(t, model) for _, t in judge])
    shares = {q: sizes[q] / sum(sizes.values()) / max(1, (y == q).sum()) * len(y) for q in (0, 1)}
    slope, intercept = _logistic(x, y, np.where(y == 1, shares[1], shares[0])) if len(y) else (0.0, 0.0)
    return QualityModel(good, bad, slope, intercept, level)


def score(model: QualityModel, text: str | Column = "text") -> Column:
    """Probability from 0 to 1 that a text is good; null is scored as the empty text."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        x = np.array([size_difference(t, model) for t in texts], dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(model.slope * x + model.intercept, -30, 30))))

    column = F.col(text) if isinstance(text, str) else text
    return scored(F.coalesce(column.cast("string"), F.lit("")))
