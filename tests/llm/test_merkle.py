import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from canvass.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(nodes):
    """Root, and per leaf the digests of its siblings, by building the levels one after the other."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    paths[leaf] += [nodes[j] for j in run if j != i]
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [sha(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append((row[0] is not None, row[0] or 0, plain_leaf(row)))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: plain_tree([leaf for *_, leaf in sorted(trees[s])]) for s in order}
    root, above = plain_tree([built[s][0] for s in order])
    return sorted(
        (leaf, built[s][0], root, "".join(path + above[i]))
        for i, s in enumerate(order) for (*_, leaf), path in zip(sorted(trees[s]), built[s][1])
    )


@pytest.mark.parametrize("levels", [8, 1, 2])
def test_equals_building_level_by_level(spark, levels):
    rng = random.Random(levels)
    sizes = {None: 1, "": 3, "é": 4, "z": 28, "a": 90, "B": 2}
    rows = [
        (rng.randrange(10**6), s, rng.choice(["en", None]), rng.choice([None, 5]), rng.choice(["", None, "a\nb", "ü" * 2000]), "x", 1)
        for s, n in sizes.items() for _ in range(n)
    ]
    rows += [(None, "a", None, None, None, None, None)] * 2 + [(7, "a", "en", 1, "one", "", 0), (7, "a", "en", 1, "two", "", 0)] * 2
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle.manifest(docs, levels).withColumns({"siblings": merkle.siblings(), "folded": merkle.fold(F.col("leaf"))})
    got = found.select("leaf", "subroot", "root", "siblings", "folded").collect()
    assert sorted(tuple(r)[:4] for r in got) == expected(rows)
    assert all(r["folded"] == r["root"] for r in got)


def test_a_changed_document_leads_to_another_root(spark):
    rows = [(i, "s", "en", 3, f"a\n{i}", "", 0) for i in range(5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = merkle.leaf(text=F.replace("text", F.lit("\n"), F.lit("")))
    found = merkle.manifest(docs, now=F.when(F.col("doc_id") == 3, changed).otherwise(merkle.leaf()))
    intact = found.select("doc_id", (merkle.fold(F.col("now")) == F.col("root")).alias("intact"))
    assert {r["doc_id"]: r["intact"] for r in intact.collect()} == {0: True, 1: True, 2: True, 3: False, 4: True}


def test_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
