"""Whole texts to token ids, fast on corpora where words repeat.

A byte-level BPE tokenizer never merges across the start of a word that
follows a space, so texts may be cut there and each distinct piece encoded
once. The ids equal those of encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text encoded together.
PORTION = 16_000_000
#: A text with white space next to white space or at its end, or any but spaces and line feeds, is encoded whole.
AWKWARD = r"[ \n](?:[ \n]|$)|[\x00\t\v\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: Begins a piece that no space precedes.
TIGHT = "\0"
#: Latin letters, then marks: the word goes straight to the merges, and so do the marks.
PLAIN = r"^(?P<tight>\x00?)(?P<word>[A-Za-zÀ-ÖØ-öø-ɏ]+)(?P<marks>[!-/:-@\[-`{-~]*)$"
#: The character by which a byte-level vocabulary writes each byte: itself if printable, else the next from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
#: A line feed is in no piece of letters and marks, so it can part them.
END = chr(BYTE_NAMES[10])


def portions(batch: pa.RecordBatch, column: int = 1) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices that hold about PORTION bytes of text, or one longer text."""
    size = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64))
    edges = [0, *(np.flatnonzero(np.diff(size // PORTION)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


class TextEncoder:
    """Encodes texts to arrays of unsigned 32-bit token ids, as the tokenizer file does by itself.

    The strings of special tokens inside a text become those tokens; such texts are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.awkward = "|".join([AWKWARD, *special])
        self.merges = Tokenizer(self.tokenizer.model)
        names = self.merges.get_vocab()
        self.bytes_of = np.zeros(max(names.values()) + 1, np.int64)
        self.bytes_of[list(names.values())] = list(map(len, names))

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, found: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and marks in a row, and how many ids each piece has."""
        tight, word, marks = (found.field(n) for n in ("tight", "word", "marks"))
        lines = pc.binary_join_element_wise(
            pc.if_else(pc.equal(tight, ""), " ", ""), word, pc.if_else(pc.equal(marks, ""), "", "\n"), marks, ""
        )
        text = "\n".join(lines.to_numpy(zero_copy_only=False).tolist())
        parts = text.encode().decode("latin-1").translate(BYTE_NAMES).split(END) if text else []
        runs = [parts[i : i + 1000] for i in range(0, len(parts), 1000)]
        encoded = self.merges.encode_batch_fast(runs, is_pretokenized=True, add_special_tokens=False)
        ids = np.concatenate([np.empty(0, np.uint32), *(np.array(e.ids, np.uint32) for e in encoded)])
        size = pc.binary_length(lines).to_numpy() - pc.not_equal(marks, "").to_numpy(zero_copy_only=False)
        ends = np.searchsorted(np.cumsum(self.bytes_of[ids]), np.cumsum(size)) + 1
        return ids, np.diff(ends, prepend=0)

    def _pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """The ids of each distinct piece."""
        found = pc.extract_regex(pieces, PLAIN)
        plain = found.is_valid().to_numpy(zero_copy_only=False)
        ids, sizes = self._plain(found.filter(pa.array(plain)))
        others = pieces.filter(pa.array(~plain)).to_numpy(zero_copy_only=False)
        rest = self._whole([p[1:] if p.startswith(TIGHT) else f" {p}" for p in others])
        place = np.empty(len(pieces), np.int32)
        place[plain], place[~plain] = np.arange(len(sizes)), np.arange(len(sizes), len(pieces))
        ends = np.cumsum([0, *sizes.tolist(), *map(len, rest)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([ids, *rest]))).take(pa.array(place))

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of each text; there is no null text."""
        awkward = pc.match_substring_regex(texts, self.awkward)
        whole = iter(self._whole(texts.filter(awkward).to_pylist()))
        tame = pc.binary_join_element_wise(TIGHT, texts.filter(pc.invert(awkward)), "")
        words = pc.split_pattern(pc.replace_substring(tame, "\n", f" {TIGHT}\n {TIGHT}"), " ")
        distinct = words.flatten().dictionary_encode()
        ids = self._pieces(distinct.dictionary).take(distinct.indices)
        ends = ids.offsets.to_numpy()[words.offsets.to_numpy() - words.offsets[0].as_py()]
        flat = ids.values.to_numpy()
        cut = (flat[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist()))
        return [next(whole) if w else next(cut) for w in awkward.to_pylist()]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and tokenizer file, as loading the vocabulary takes time."""
    return TextEncoder(path)
