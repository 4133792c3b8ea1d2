import hashlib
import re
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from canvass.llm.exact_dedup import drop_copies, find_copies, golomb_decode, golomb_encode

SCHEMA = "doc_id long, text string, sender string, sha string"


def plain(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[plain(text)].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        left = 1
        for i in sorted(ids, key=lambda i: (i is None, i)):
            out.append((i, keep, len(ids), left == 1, sha))
            left = 0
    return out


def rows_of_each_kind():
    texts = ["a  b", "a\tb", "a b", "", None, " ", "\n", "ab", "a b", "a　b", "é" * 5000, "é" * 5000, "x y " * 9000]
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)]
    return rows + [(2, "a b", "clash", None), (None, "a b", None, None), (None, "alone", None, None), (40, "x y " * 9000, "", "")]


@given(st.sets(st.integers(0, 2**59), max_size=300))
def test_golomb_round_trip(values):
    values = np.array(sorted(values), dtype=np.int64)
    assert golomb_decode(golomb_encode(values), len(values)).tolist() == values.tolist()


def test_find_copies_equals_grouping_by_text(spark):
    rows = rows_of_each_kind()
    found = find_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), owner_rows=4)
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(rows), key=key)


def test_drop_copies_keeps_one_row_for_each_text(spark):
    rows = rows_of_each_kind()
    kept = drop_copies(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert kept.columns == ["doc_id", "text", "sender", "sha"]
    want = sorted(str((r[0], r[4])) for r in expected(rows) if r[3])
    got = sorted(str((r["doc_id"], hashlib.sha256(plain(r["text"]).encode()).hexdigest())) for r in kept.collect())
    assert got == want


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert find_copies(none).count() == 0
    assert drop_copies(none).count() == 0
