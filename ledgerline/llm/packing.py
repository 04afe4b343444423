"""Documents as token sequences of one length, packed by best fit.

Documents are tokenized, ended with a separator and cut only where they are
longer than a sequence. The pieces are then packed in turns that all tasks take
part in. Each turn sorts pieces and gaps by size, and sweeps from large to
small: a piece takes the smallest gap that is large enough and not yet taken.
Seen as brackets, a gap opens and a piece closes, so the running count of open
gaps tells which piece takes which gap wherever the two lie, and no two pieces
can take the same one. Gaps then shrink and the next turn begins. When no piece
fits any gap, the longest pieces left open new sequences.
"""

from __future__ import annotations

import functools
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.functions.ordering import keyed_scan
from ledgerline.llm.words import read, word_numbers
from ledgerline.session import materialize

SEPARATOR = 1
PIECE_COLUMNS = ["piece", "start", "length", "ids_crc32"]


# Kinds of bytes: white space, ASCII letters, ASCII marks other than the apostrophe, and all others.
_KIND = np.full(256, 3, np.uint8)
_KIND[list(b" \t\n\x0b\f\r")] = 0
_KIND[[c for c in range(128) if chr(c).isalpha()]] = 1
_KIND[[c for c in range(33, 127) if not chr(c).isalnum() and c != ord("'")]] = 2


class WordIds(dict):
    """Ids of words, for a tokenizer that drops white space and case and parts letters from marks.

    Texts are cut where such a tokenizer cuts them anyway, so a text's ids are
    those of its parts in turn, and each different part is tokenized once. Parts
    are known by 64-bit numbers; about ``size`` of them are remembered.
    """

    def __init__(self, tokenizer: str, size: int = 1 << 20):
        super().__init__()
        self.tokenizer, self.size = Tokenizer.from_str(tokenizer), size
        self.part = self.tokenizer.model.tokenize

    def encode(self, word: bytes) -> bytes:
        if word.isalpha() and word.isascii():  # one token to be, in the form that the merges work on
            ids = [t.id for t in self.part(word.decode())]
        else:
            ids = self.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def of(self, bodies: list[bytes]) -> Iterator[bytes]:
        """The ids of each text, 4 bytes each."""
        body = b"\n".join(bodies)
        if not body.isascii():
            # A letter with a mark of its own keeps its case, as some pairs are one character in lower case only.
            letters, low = np.frombuffer(body, np.uint8), np.frombuffer(body.lower(), np.uint8).copy()
            marked = np.flatnonzero(letters[1:] > 127)
            low[marked] = letters[marked]
            body = low.tobytes()
        else:
            body = body.lower()
        kind = np.concatenate([[0], _KIND[np.frombuffer(body, np.uint8)], [0]])
        now, last = kind[1:], kind[:-1]
        cut = (now != last) & ((now == 0) | (last == 0) | (now + last == 3))
        edges = np.flatnonzero(cut)
        inside = kind[edges + 1] > 0
        starts, ends = edges[inside], np.append(edges, len(body))[1:][inside]
        numbers, first, which = np.unique(word_numbers(body, starts), return_index=True, return_inverse=True)
        if len(self) > self.size:
            self.clear()
        parts = []
        for number, a, b in zip(numbers.tolist(), starts[first].tolist(), ends[first].tolist()):
            ids = self.get(number)
            if ids is None:
                ids = self[number] = self.encode(body[a:b])
            parts.append(ids)
        sizes = np.array([len(p) // 4 for p in parts], np.int64)
        flat, begin = np.frombuffer(b"".join(parts), "<u4"), np.cumsum(sizes) - sizes
        count = sizes[which]
        after = np.cumsum(count)
        ids = flat[np.repeat(begin[which] - after + count, count) + np.arange(after[-1] if len(after) else 0)]
        # Where each text's parts end, then where its ids end.
        stops = np.searchsorted(starts, np.cumsum([len(b) + 1 for b in bodies]))
        stops = np.concatenate([[0], after])[stops].tolist()
        for a, b in zip([0, *stops], stops):
            yield ids[a:b].tobytes()


# One for each Python worker, which runs many tasks.
word_ids = functools.lru_cache(maxsize=1)(WordIds)


def token_bytes(texts: pa.Array, tokenizer: str, end: int = SEPARATOR, at_once: int = 1 << 20) -> Iterator[bytes]:
    """Ids of each text and ``end``, 4 bytes each, worked out for about ``at_once`` bytes of text at a time."""
    ids, held, size = word_ids(tokenizer), [], 0

    def done() -> Iterator[bytes]:
        # The names of special tokens hold marks and letters that belong together.
        plain = ids.of([b"" if b"<|" in b else b for b in held]) if held else ()
        for body, data in zip(held, plain):
            if b"<|" in body:
                data = np.array(ids.tokenizer.encode(body.decode("utf-8"), add_special_tokens=False).ids, "<u4").tobytes()
            yield data + end.to_bytes(4, "little")

    for text in texts:
        held.append((text.as_py() or "").encode("utf-8", "replace"))
        size += len(held[-1])
        if size >= at_once:
            yield from done()
            held, size = [], 0
    yield from done()


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file ``path``, or word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_pieces(docs: DataFrame, tokenizer: str, room: int = 4096, key: str = "doc_id") -> DataFrame:
    """Every document's tokens in pieces of at most ``room``: place, length and CRC-32 of each piece."""
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cuts = [], []
            for row, data in enumerate(token_bytes(batch.column(1), sent.value)):
                for piece, at in enumerate(range(0, len(data), 4 * room)):
                    part = data[at:at + 4 * room]
                    rows.append(row)
                    cuts.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*cuts), [pa.int32()] + 3 * [pa.int64()])] if cuts else [
                pa.array([], t) for t in [pa.int32()] + 3 * [pa.int64()]]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], [key, *PIECE_COLUMNS])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(run, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def _longest(pieces: DataFrame, wanted: int) -> Column:
    """Condition that about ``wanted`` of the longest pieces meet, at least one."""
    # One row for each length, so at most as many as a sequence has tokens.
    left = wanted
    for size, count in sorted(((r["size"], r["count"]) for r in pieces.groupBy("size").count().collect()), reverse=True):
        if count >= left:
            cut = pieces.filter(F.col("size") == size).agg(F.percentile_approx("row", left / count, 10000)).first()[0]
            return (F.col("size") > size) | ((F.col("size") == size) & (F.col("row") <= cut))
        left -= count
    return F.lit(True)


def _turn(pieces: DataFrame, gaps: DataFrame) -> DataFrame:
    """Pieces and gaps (``row``, ``size``, ``kind`` -1 or 1) with ``taken``: the gap's row and size for a placed
    piece, and ``used`` for a gap that a piece took."""
    order = [F.col("size").desc(), F.col("kind").desc(), F.col("row")]
    events = pieces.select("row", "size", F.lit(-1).alias("kind")).unionByName(gaps.select("row", "size", F.lit(1).alias("kind")))
    level = F.col("open") + F.when(F.col("kind") < 0, 1).otherwise(0)
    swept = keyed_scan(events, [], order, "kind", "sum", "open").withColumn("level", level)

    def pair(rows: DataFrame, *within: Column | str) -> DataFrame:
        near = Window.partitionBy("level", *within).orderBy(*order)
        before, after = F.lag(F.struct("kind", "row", "size")).over(near), F.lead("kind").over(near)
        return (rows.withColumn("_before", before).withColumn("_after", after)
                    .withColumn("taken", F.when((F.col("kind") < 0) & (F.col("_before.kind") > 0),
                                                F.struct("_before.row", "_before.size")))
                    .withColumn("used", (F.col("kind") > 0) & F.coalesce(F.col("_after") < 0, F.lit(False)))
                    .drop("_before", "_after"))

    # Near sizes first: what is left has one piece and one gap at most for each level and range of sizes.
    met = materialize(pair(swept, F.floor(F.col("size") / 64)), "near-gaps")
    done = F.col("taken").isNotNull() | F.col("used")
    return met.filter(done).unionByName(pair(met.filter(~done).drop("taken", "used")))


def best_fit(pieces: DataFrame, room: int = 4096) -> DataFrame:
    """``pieces`` (with ``length`` from 1 to ``room``) and their ``sequence_id`` and ``offset`` in it."""
    columns = pieces.columns
    pieces = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    waiting = pieces.select(F.col("_row").alias("row"), F.col("length").alias("size"))
    total, halves = waiting.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count_if(2 * F.col("size") > room)).first()
    placed = [pieces.select(F.col("_row").alias("row"), F.col("_row").alias("sequence_id"), F.lit(0).alias("turn")).limit(0)]
    gaps = waiting.limit(0)
    opened = max(halves, math.ceil(total / room))
    turn = 0
    while total:
        if opened:
            first = _longest(waiting, opened)
            placed.append(waiting.filter(first).select("row", F.col("row").alias("sequence_id"), F.lit(turn).alias("turn")))
            gaps = gaps.unionByName(waiting.filter(first & (F.col("size") < room)).select("row", (room - F.col("size")).alias("size")))
            waiting = waiting.filter(~first)
        turn += 1
        most = waiting.agg(F.max("size")).first()[0]
        if most is None:
            break
        # A gap with room for several of the longest pieces is offered as so many gaps.
        parts = F.greatest(F.lit(1), F.floor(F.col("size") / most))
        offered = (gaps.groupBy("row").agg(F.sum("size").alias("size")).withColumn("parts", parts)
                       .select("row", "size", "parts", F.explode(F.sequence(F.lit(1).cast("long"), "parts")).alias("part"))
                       .select("row", (F.floor(F.col("size") / F.col("parts")) + F.when(
                           F.col("part") == 1, F.col("size") % F.col("parts")).otherwise(0)).alias("size")))
        after = materialize(_turn(waiting, offered), "turn")
        taken = after.filter(F.col("taken").isNotNull())
        placed.append(taken.select("row", F.col("taken.row").alias("sequence_id"), F.lit(turn).alias("turn")))
        gaps = (after.filter((F.col("kind") > 0) & ~F.col("used")).select("row", "size")
                     .unionByName(taken.select(F.col("taken.row").alias("row"), (F.col("taken.size") - F.col("size")).alias("size"))))
        waiting = after.filter((F.col("kind") < 0) & F.col("taken").isNull()).select("row", "size")
        found, total = taken.count(), waiting.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
        opened = 0 if found else math.ceil(total / room)
    where = functools.reduce(DataFrame.unionByName, placed)
    before = Window.partitionBy("sequence_id").orderBy("turn", "_row").rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.join(where, F.col("_row") == F.col("row"))
                  .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
                  .select(*columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, room: int = 4096) -> DataFrame:
    """Pieces of all documents and their places in sequences of at most ``room`` tokens.

    A missing or empty text is a separator alone; repeated rows are packed as often as they stand there.
    """
    return best_fit(token_pieces(docs, tokenizer_text(tokenizer), room), room)


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return pack_documents(read(spark, location, "documents"))
