"""Byte-level BPE: texts to token ids and back.

A text is cut before spaces that follow other characters, where such a
tokenizer cuts it anyway, so each different chunk is encoded once per task. A
word of a chunk is a row of parts, at first its bytes, beside the ranks of the
merges between neighbours. The lowest rank is looked up again and again, the
boundary that it stands for goes, and the two ranks beside it are renewed. Long
words, where each look-up would cost too much, take the next merge from a heap.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.words import read

CHUNK = re.compile(r"(?<=\S)(?= )")
# How byte-level tokenizers divide ASCII text into words; other text is left to the tokenizer itself.
ASCII_WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
SHORT = 64
NO_MERGE = 1 << 62


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteBpe(dict):
    """Token ids of chunks, 4 bytes each, worked out when first asked for; about ``size`` chunks are remembered."""

    def __init__(self, tokenizer: str, size: int = 1 << 19):
        super().__init__()
        parts, letters, self.size = json.loads(tokenizer), byte_letters(), size
        vocabulary = parts["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.bytes = {i: bytes(map(letters.__getitem__, token)) for token, i in vocabulary.items() if token not in self.special}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        self.first = [0] * 256
        for letter, byte in letters.items():
            self.first[byte] = vocabulary[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
        self.rank = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.made = [vocabulary[a + b] for a, b in pairs]
        self.names = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.divide = Tokenizer.from_str(tokenizer).pre_tokenizer.pre_tokenize_str

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.size:
            self.clear()
        words = ASCII_WORDS.findall(chunk) if chunk.isascii() else [chunk[a:b] for _, (a, b) in self.divide(chunk)]
        if len(words) > 1:
            found = b"".join([self.get(word) or self.word(word) for word in words])
        else:
            found = self.word(chunk)
        self[chunk] = found
        return found

    def word(self, word: str) -> bytes:
        parts = [self.first[byte] for byte in word.encode()]
        self[word] = ids = np.array(self.short(parts) if len(parts) <= SHORT else self.long(parts), "<u4").tobytes()
        return ids

    def short(self, parts: list[int]) -> list[int]:
        """``parts`` after all merges, the lowest rank first and the leftmost of equal ones."""
        rank = self.rank.get
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) < NO_MERGE:
            at = ranks.index(low)
            parts[at] = self.made[low]
            del parts[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), NO_MERGE)
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), NO_MERGE)
        return parts

    def long(self, parts: list[int]) -> list[int]:
        """The same as ``short``, in time that grows little faster than the word."""
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.rank.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            low, at = heapq.heappop(heap)
            gone = after[at]
            # A part that is gone is -1, so its pairs have no rank.
            if gone == end or self.rank.get((parts[at], parts[gone])) != low:
                continue
            parts[at], parts[gone], after[at] = self.made[low], -1, after[gone]
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end and (r := self.rank.get((parts[left], parts[after[left]]))) is not None:
                    heapq.heappush(heap, (r, left))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, 4 bytes each; names of special tokens in it become these tokens."""
        pieces = self.names.split(text) if self.names and self.names.search(text) else [text]
        return b"".join(
            self.special[piece].to_bytes(4, "little") if odd else b"".join(map(self.__getitem__, CHUNK.split(piece)))
            for odd, piece in ((i % 2, piece) for i, piece in enumerate(pieces)) if piece)

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that are no text become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def byte_bpe(tokenizer: str) -> ByteBpe:
    """One for each Python worker, which runs many tasks."""
    return ByteBpe(tokenizer)


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file ``path``, or byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id") -> DataFrame:
    """``key`` and the ``ids`` (4 bytes each, little-endian) of every row's text; a missing text has none."""
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(sent.value)
        for batch in batches:
            ids = [bpe.encode((text.as_py() or b"").decode("utf-8", "replace")) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], [key, "ids"])

    return docs.select(key, F.col("text").cast("binary")).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids binary")


def decode_ids(rows: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``rows`` with the ``decoded`` text of their ``ids``; missing ids give a missing text."""
    sent = rows.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))
    columns = [c for c in rows.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(sent.value)
        for batch in batches:
            ids = batch.column(columns.index("ids"))
            texts = [bpe.decode(row.as_py()) if row.is_valid else None for row in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*columns, "decoded"])

    kept = rows.select(*columns)
    return kept.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", decoded string")


def token_digests(spark: SparkSession, location: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, for every document."""
    decoded = decode_ids(encode_texts(read(spark, location, "documents")))
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
