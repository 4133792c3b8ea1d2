"""Secrets in texts: known patterns, and random strings found by character Markov models.

Everything here is a Spark SQL expression. Two first-order Markov models are
trained, one on random strings and one on ordinary words and identifiers. A
token whose characters follow the first model much better than the second looks
like a key or a password.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import whole_text

ASSIGNMENT = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Kinds in the order in which spans that start together are listed: pattern, and what a match must fulfil.
PATTERNS = {
    "assign": (ASSIGNMENT, lambda match: F.char_length(F.regexp_extract(match, ASSIGNMENT, 2)) >= 12),
    "access": (r"AKIA[A-Z0-9]{14,}", None),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}", None),
}
#: Characters of tokens that the Markov models judge; a token has a digit and at least 20 of them.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}"
MARK, STAND_IN = "\x01", "\x02"


def spans(text: Column, kind: str, order: int, pattern: str, keep=None) -> Column:
    """Array of (start, order, end, kind, match): non-overlapping matches from the left, in code points.

    Matches are fenced with a mark and the text is split there, so the places
    follow from the lengths of the parts. `text` must not hold the mark. The
    parts are placed in blocks first and then within each block, since adding
    to an array copies it.
    """
    none = F.expr("cast(array() as array<struct<start:int,order:int,end:int,kind:string,match:string>>)")
    no_blocks = F.expr("cast(array() as array<struct<at:int,parts:array<string>>>)")

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        span = F.struct(
            state["at"].alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"), part.alias("match")
        )
        wanted = state["inside"] if keep is None else state["inside"] & keep(part)
        found = F.when(wanted, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), found.alias("found"))

    def next_block(state: Column, parts: Column) -> Column:
        block = F.struct(state["at"].alias("at"), parts.alias("parts"))
        end = state["at"] + F.char_length(F.array_join(parts, ""))
        return F.struct(end.alias("at"), F.concat(state["blocks"], F.array(block)).alias("blocks"))

    def found_in(parts: Column) -> Column:
        # An even number of parts, so that every block starts outside a match.
        width = (F.ceil(F.sqrt(F.size(parts)) / 2) * 2).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(parts), width), lambda i: F.slice(parts, i, width))
        placed = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), no_blocks.alias("blocks")), next_block, lambda s: s["blocks"])
        start = lambda block: F.struct(block["at"].alias("at"), F.lit(False).alias("inside"), none.alias("found"))
        return F.flatten(F.transform(placed, lambda b: F.aggregate(b["parts"], start(b), step, lambda s: s["found"])))

    fenced = F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK)
    # The one-element array has the text split once, not once for each part.
    return F.when(text.rlike(pattern), F.flatten(F.transform(F.array(fenced), found_in))).otherwise(none)


def _overlaps(token: Column, kind: str) -> Column:
    """Whether a token overlaps a span of `kind`. These are disjoint and in order, so the last one that starts before the token's end decides."""
    before = F.aggregate(
        F.array(*[F.lit(1 << b) for b in range(30, -1, -1)]), F.lit(0),
        lambda n, more: F.when(F.get(F.col(kind), n + (more - 1))["start"] < token["end"], n + more).otherwise(n),
    )
    return F.coalesce(F.get(F.col(kind), before - 1)["end"] > token["start"], F.lit(False))


def _pairs(token: Column) -> Column:
    """The pairs of neighbouring characters of a token."""
    return F.transform(F.sequence(F.lit(1), F.char_length(token) - 1), lambda i: F.substring(token, i, F.lit(2)))


def train(docs: DataFrame, sample_docs: int = 2000, random_strings: int = 20_000) -> list[float]:
    """Log-likelihood ratio of each pair of characters, the random model against the ordinary one.

    The ordinary sample is every word of `sample_docs` documents, chosen by a
    hash of their id, that matches no secret pattern. The random sample is
    `random_strings` strings of 43 characters made from hashes. Both models
    are smoothed, so they exist without any document.
    """
    chosen = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    text = whole_text()
    for pattern, _ in PATTERNS.values():
        text = F.regexp_replace(text, pattern, " ")
    words = docs.select(F.col("doc_id").alias("id"), text.alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("doc_id")
    ).select(F.explode(F.split("text", r"[^A-Za-z0-9+/_=-]+")).alias("token"))
    noise = F.rtrim(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))), F.lit("="))
    strings = docs.sparkSession.range(random_strings).select(noise.alias("token"))
    both = words.select(F.lit(0).alias("is_random"), "token").union(strings.select(F.lit(1), "token"))
    counted = (
        both.where(F.char_length("token") > 1).select("is_random", F.explode(_pairs(F.col("token"))).alias("pair"))
        .groupBy("is_random", "pair").count().collect()
    )
    n = len(ALPHABET)
    counts = [[[0] * n for _ in range(n)] for _ in range(2)]
    for r in counted:
        counts[r["is_random"]][ALPHABET.index(r["pair"][0])][ALPHABET.index(r["pair"][1])] = r["count"]
    ordinary, random = map(_transitions, counts)
    return [round(math.log(r / o), 4) for rs, os in zip(random, ordinary) for r, o in zip(rs, os)]


def _transitions(counts: list[list[int]]) -> list[list[float]]:
    """Probability of each character after each other; where one was seldom seen, what is common anywhere decides."""
    total = sum(map(sum, counts))
    common = [(sum(column) + 1) / (total + len(counts)) for column in zip(*counts)]
    return [[(c + 5 * p) / (sum(row) + 5) for c, p in zip(row, common)] for row in counts]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a token, the random model against the ordinary one."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    place = lambda pair, i: F.instr(F.lit(ALPHABET), F.substring(pair, i, 1)) - 1
    return F.aggregate(
        _pairs(token), F.lit(0.0),
        lambda total, pair: total + F.get(table, place(pair, 1) * len(ALPHABET) + place(pair, 2)),
    )


def listed(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, ratios: list[float] | None = None, least: float = 12.0) -> DataFrame:
    """One row per document: doc_id, and `secrets`, an array of (start, order, end, kind, match).

    Kinds are those of PATTERNS, and `random` for tokens that overlap none of
    them and whose log-likelihood ratio is at least `least`. Places count code
    points, the end is exclusive. A null text is an empty one and has no
    secrets. Other columns are ignored.
    """
    ratios = train(docs) if ratios is None else ratios
    text = F.col("text")
    known = [spans(text, kind, i, *rule).alias(kind) for i, (kind, rule) in enumerate(PATTERNS.items())]
    tokens = spans(text, "random", len(PATTERNS), TOKEN).alias("tokens")
    found = docs.select("doc_id", F.translate(whole_text(), MARK, STAND_IN).alias("text")).select("doc_id", *known, tokens)
    free = lambda t: reduce(and_, [~_overlaps(t, kind) for kind in PATTERNS])
    random = F.filter("tokens", lambda t: free(t) & (randomness(t["match"], ratios) >= least))
    return found.select("doc_id", F.array_sort(F.concat(*PATTERNS, random)).alias("secrets"))
