import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from canvass.llm.common import tokenizer_path
from canvass.llm.packing import best_fit, pack, pack_documents
from canvass.llm.token_ids import TextEncoder

ODD_TEXTS = [
    "", " ", "  two  spaces ", "a\n\nb", "a \n b", "tab\t x", "end ", "\n", "it's a 's 're", "née  façade ", "x  y",
    "a\0b c", "<|endoftext|> text", "a<|endoftext|>", "漢字 かな　字", "😀 emoji 👩‍👩‍👧 ok", "nospace" * 3000, "\r\n line\r\n", "a\x1c b\x1cc d",
    "one two\nthree four. Five,six\nseven", "a " * 5000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def test_encoder_equals_encoding_whole_texts(tokenizer):
    rng = random.Random(5)
    parts = ["word", " ", "\n", "  ", ".", "'s", "é", "12", "\t", "!", " ", "x"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=30)) for _ in range(400)]
    encoder = TextEncoder(tokenizer_path())
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(pa.array(texts))):
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_every_token_has_one_place(spark, tokenizer):
    texts = [*ODD_TEXTS, None, "a b c " * 700, "repeat", "repeat"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string, length int").repartition(3)
    found = pack_documents(docs, tokenizer_path(), keep_ids=True).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"], r["ids"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    for i, text in enumerate(texts):
        own = sorted(pieces[i])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [t for p in own for t in p[4]] == ids
        assert [p[0] for p in own] == list(range(len(own)))
        assert [p[1] for p in own] == [sum(p[2] for p in own[:k]) for k in range(len(own))]
        assert all(p[2] == 1024 for p in own[1:])
        assert all(p[3] == zlib.crc32(np.array(p[4], "<u4").tobytes()) for p in own)
    total = sum(r["length"] for r in found)
    assert len(sequences) <= -(-total // 1024) + 1


def test_best_fit_takes_the_fullest_bin_with_room():
    assert best_fit(np.array([7, 6, 3, 4]), 10).tolist() == [0, 1, 0, 1]
    assert best_fit(np.array([5, 5, 5]), 10).tolist() == [0, 0, 1]


def test_underfull_sequences_of_many_partitions_are_merged(spark):
    items = spark.range(0, 32, 1, 32).select("id", (100 + F.col("id") % 4 * 100).cast("int").alias("length"))
    assert pack(items, 1000).select("sequence_id").distinct().count() == 8
    few = pack(items, 1000, task_items=8)
    assert few.count() == 32 and few.groupBy("sequence_id").sum("length").where("`sum(length)` > 1000").isEmpty()
    assert few.select("sequence_id").distinct().count() <= 12


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path()).count() == 0
