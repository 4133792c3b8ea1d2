"""The language of web pages, from several pieces of evidence.

The likelihood of a page's text under each language is combined by Bayes' rule
with the language its markup declares, the suffix of its address, and a prior of
its host. All three are learnt from the pages themselves: each page counts for a
language as far as its text speaks for it. A host's prior leans on that of its
domain, and the domain's on that of all pages, the more the fewer pages it has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import small_side, stored, whole_text

BUCKETS = 1 << 15
#: A text speaks as loudly as this many independent trigrams at most.
TEXT_WEIGHT = 60
#: Comments, scripts, styles and tags. One that is never closed reaches to the end of the page, so each character is read once.
HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[a-z/!?][^>]*(?:>|\Z)")
DECLARED = r"""(?i)<html\b[^<>]*?\slang\s*=\s*["']?([a-z]{2,3})\b"""


def trigrams(text: str) -> np.ndarray:
    """Buckets of the byte trigrams of a lower-case text."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64)
    return (data[:-2] * 7919 + data[1:-1] * 263 + data[2:] * 31) % BUCKETS if len(data) > 2 else np.zeros(0, np.int64)


@dataclass(frozen=True)
class TextModel:
    """Log-probability of each trigram bucket (rows) in each language (columns)."""

    languages: list[str]
    table: np.ndarray

    def likelihood(self, text: str) -> np.ndarray:
        """Log-likelihood of a whole text in each language, at most TEXT_WEIGHT trigrams strong."""
        counts = np.bincount(trigrams(text), minlength=0)
        found = np.flatnonzero(counts)
        total = counts.sum()
        return (counts[found] @ self.table[found]) * min(1.0, TEXT_WEIGHT / total) if total else np.zeros(len(self.languages))


def train(docs: DataFrame, sample_docs: int = 1000) -> TextModel:
    """Learn trigrams from up to `sample_docs` documents of each value of `lang`, chosen by a hash of their id."""
    known = docs.where("lang is not null and doc_id is not null")
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    picked = None
    for lang in languages:
        part = known.where(F.col("lang") == lang).select(F.col("doc_id").alias("id"), "lang").orderBy(F.xxhash64("doc_id")).limit(sample_docs)
        picked = part if picked is None else picked.union(part)
    if picked is None:
        return TextModel(["und"], np.zeros((BUCKETS, 1)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                found[lang] = found.get(lang, 0) + np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, counts in found.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], names=["lang", "bucket", "n"])

    texts = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(picked), F.col("doc_id") == F.col("id"))
    counted = texts.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
    table = np.full((BUCKETS, len(languages)), 0.5)
    for lang, rows in counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas().groupby("lang"):
        table[rows["bucket"].to_numpy(), languages.index(lang)] += rows["n"].to_numpy()
    return TextModel(languages, np.log(table / table.sum(axis=0)))


def _shares(scores: Column) -> Column:
    """Log-scores as probabilities."""
    powers = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def identify(pages: DataFrame, model: TextModel, smoothing: float = 5.0) -> DataFrame:
    """One row per page: page_id, host, declared, suffix, lang, probability, text_lang.

    `pages` has page_id, url and html; other columns are ignored. `declared`,
    `suffix` and `host` are empty texts where a page has none, and such pages
    share the evidence of that. `suffix` is the last part of the host name, with
    the first folder of the path if that has two letters. A page does not count
    for its own host's prior. Without any evidence the most common language wins.
    """
    n = len(model.languages)

    @F.pandas_udf("array<double>")
    def likelihood(html: pd.Series) -> pd.Series:
        return pd.Series([model.likelihood(HIDDEN.sub(" ", h)).tolist() for h in html])

    url, html = F.lower(whole_text("url")), whole_text("html")
    host = F.regexp_extract(url, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    folder = F.regexp_extract(url, r"^[^:]*://[^/?#]*(/[a-z]{2})(?=[/?#]|$)", 1)
    rows = pages.select(
        "page_id", host.alias("host"), F.lower(F.regexp_extract(html, DECLARED, 1)).alias("declared"),
        F.concat(F.regexp_extract(host, r"([^.]*)$", 1), folder).alias("suffix"), likelihood(html).alias("text"),
    ).withColumn("domain", F.regexp_extract("host", r"([^.]*\.?[^.]*)$", 1)).withColumn("own", _shares(F.col("text")))
    rows = stored(rows)
    sums = F.array(*[F.sum(F.col("own")[i]) for i in range(n)]).alias("seen")
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda x, y: x + y)
    everywhere = [x or 0.0 for x in rows.agg(sums).first()["seen"]]
    common = F.array(*[F.lit((x + 1) / (sum(everywhere) + n)) for x in everywhere])

    def lean(seen: Column, prior: Column) -> Column:
        """Shares of languages, with `smoothing` pages' worth of the prior added."""
        return F.zip_with(seen, prior, lambda s, p: (s + smoothing * p) / (total(seen) + smoothing))

    domains = rows.groupBy("domain").agg(sums).select(F.col("domain").alias("d"), lean(F.col("seen"), common).alias("above"))
    hosts = rows.groupBy("host", "domain").agg(sums).select(F.col("host").alias("h"), "domain", "seen")
    hosts = stored(hosts.join(domains, F.col("domain") == F.col("d")).select("h", "seen", "above"))
    found = rows.join(small_side(hosts, 100_000), F.col("host") == F.col("h"))
    others = F.zip_with("seen", "own", lambda s, o: F.greatest(s - o, F.lit(0.0)))
    scores = F.zip_with("text", lean(others, F.col("above")), lambda t, p: t + F.log(p))
    for name in ("declared", "suffix"):
        values = rows.groupBy(F.col(name).alias(f"{name}_value")).agg(sums)
        speaks = F.transform(lean(F.col("seen"), common), lambda p: F.log(p))
        values = stored(values.select(f"{name}_value", F.zip_with(speaks, common, lambda p, c: p - F.log(c)).alias(f"{name}_says")))
        found = found.join(small_side(values, 100_000), F.col(name) == F.col(f"{name}_value"))
        scores = F.zip_with(scores, f"{name}_says", lambda s, e: s + e)
    names = F.array(*[F.lit(x) for x in model.languages])
    best = lambda a: F.get(names, (F.array_position(a, F.array_max(a)) - 1).cast("int"))
    return found.withColumn("_shares", _shares(scores)).select(
        "page_id", "host", "declared", "suffix", best(F.col("_shares")).alias("lang"),
        F.array_max("_shares").alias("probability"), best(F.col("text")).alias("text_lang"),
    )
