"""Byte-level BPE token ids of whole documents, cut into pieces of bounded length.

Byte-level BPE never merges across a space that is followed by a visible
character, so a text is split there and the ids of each word are remembered:
frequent words are encoded once per Python worker instead of once per use.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WORD_START = re.compile(r" (?=\S)")
#: The word split of byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class WordIds(dict):
    """Word to little-endian 32-bit ids, filled on demand and emptied at a million words to bound memory."""

    def __init__(self, encode, before: str):
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, word: str) -> bytes:
        if len(self) >= 1_000_000:
            self.clear()
        ids = np.array(self.encode(self.before + word), dtype="<u4").tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids


class Encoder:
    """Token ids of a text as the tokenizer file defines them."""

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items() if t not in self.special}
        words = tiktoken.Encoding("words", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first, self.later = WordIds(words.encode_ordinary, ""), WordIds(words.encode_ordinary, " ")

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        first, *later = WORD_START.split(text)
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


@functools.cache
def encoder(tokenizer_file: str) -> Encoder:
    return Encoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``longest`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every
    document ends with ``end_id``, so an empty or null text is one piece of one
    id. Repeated rows give repeated pieces. ``tokenizer_file`` is a byte-level
    BPE file of the ``tokenizers`` library, readable by every Python worker.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before
    the piece), ``length``, ``doc_tokens`` (ids of the whole document) and
    ``ids`` (little-endian unsigned 32-bit).
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, schema = encoder(tokenizer_file), pa.schema(
            [(c, pa.int64()) for c in ("doc_id", "start", "length", "doc_tokens")] + [("ids", pa.binary())]
        )
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, longest):
                    piece = ids[4 * start : 4 * (start + longest)]
                    rows.append((doc, start, len(piece) // 4, total, piece))
                held += len(ids)
                if held >= 8 << 20:
                    yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(cut, PIECES_SCHEMA)
