import os
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from canvass.llm import token_records
from canvass.llm.common import tokenizer_path

TEXTS = ["one two", "", None, "line\nbreak \x00\n\n", "é漢 😀", "the same", "the same", "long " * 20_000]


@pytest.fixture()
def written(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_records, "PORTIONS_PER_FILE", 2)
    rows = [(i * 7 % 11 - 3, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", "", 1), (4, "again", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value string, offset int").repartition(3)
    token_records.write_records(docs, f"{scratch}/new", tokenizer_path(), file_bytes=2)
    return rows, f"{scratch}/new"


def test_round_trip_in_order(spark, written):
    rows, folder = written
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
    found = sorted(token_records.read_index(spark, folder).collect(), key=lambda r: r["start"])
    order = [r["doc_id"] for r in found]
    assert order == sorted(order, key=lambda i: (i is not None, i))
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["ids_crc32"]) for r in found) == sorted(
        (str(i), len(ids(t)), zlib.crc32(np.array(ids(t), "<u4").tobytes())) for i, t, *_ in rows
    )
    assert [r["start"] for r in found] == np.cumsum([0] + [r["n_tokens"] for r in found])[:-1].tolist()
    back = token_records.read_records(spark, folder).collect()
    assert sorted((str(r["doc_id"]), r["ids"]) for r in back) == sorted((str(i), ids(t)) for i, t, *_ in rows)
    some = token_records.read_index(spark, folder).where("doc_id in (-3, 5)")
    assert {r["doc_id"] for r in token_records.read_records(spark, folder, some).collect()} == {-3, 5} & set(order)


def test_a_damaged_record_is_noticed(spark, written):
    _, folder = written
    name = next(f for f in sorted(os.listdir(f"{folder}/records")) if f.startswith("part-"))
    with open(f"{folder}/records/{name}", "r+b") as f:
        f.seek(20)
        byte = f.read(1)
        f.seek(20)
        f.write(bytes([byte[0] ^ 1]))
    os.remove(f"{folder}/records/.{name}.crc")
    with pytest.raises(PythonException, match="damaged record"):
        token_records.read_records(spark, folder).collect()


def test_wide_ids_and_empty_table(spark, scratch):
    ids = np.array([1, 70_000, 4_000_000_000], "<u4")
    doc_id, back, end = token_records.unframe(memoryview(token_records.frame(-5, ids)), 0)
    assert doc_id == -5 and back.tolist() == ids.tolist()
    token_records.write_records(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", tokenizer_path())
    assert token_records.read_index(spark, f"{scratch}/none").count() == 0
