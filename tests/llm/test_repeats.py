import hashlib
import random
from collections import Counter

import pytest

from canvass.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, mark string, anchor int"


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = {}
    for n, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out[n] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("length", [400, 10])
def test_equals_counting_every_string(spark, length):
    rng = random.Random(length)
    text = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    shared = [text(length // 2 + k) for k in (0, length // 2 - 3, length // 2, length // 2 + 1, 3 * length)]
    texts = [None, "", "short", text(length * 5), "ab" * length, "x" * (length + 1), "x" * length, "é" * length]
    for _ in range(40):
        texts.append("".join(rng.choice(shared) if rng.random() < 0.5 else text(rng.randrange(1, length)) for _ in range(4)))
    texts += [texts[3], texts[3], texts[9][:-7] + "edited", texts[10] * 2]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = {r["doc_id"]: tuple(r)[1:] for r in remove_repeats(docs, length).collect()}
    assert found == expected(texts, length)


def test_repeated_rows_null_ids_and_empty_table(spark):
    long = "".join(random.Random(3).choices("abcdef ", k=900))
    docs = spark.createDataFrame([(1, long, "", 1), (1, long, "", 1), (None, long, "", 1), (None, "z", "", 1)], SCHEMA)
    found = remove_repeats(docs, keep_text=True).collect()
    assert sorted((r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in found) == [(1, 0, b"z")] + [(900, 900, b"")] * 3
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
