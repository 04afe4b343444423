"""Benchmark items inside documents, a few changed words allowed.

An item with at most ``e`` changed words keeps at least one of its ``e + 1``
pieces whole, wherever the changes are. So each item is split into that many
pieces, the pieces are looked up in every document, and around each hit the
edit distance between the item and the text is computed with bit vectors.
Words are compared in lower case, without punctuation.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.ordering import global_position
from ledgerline.llm.words import read

ERROR_RATE = 0.15
# Items that a task holds at a time; a larger benchmark is searched for block by block.
ITEMS = 20_000
# Words of documents that are searched at a time.
FLAT = 1 << 21
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(r"[^\W_]+")


def distance_at_best(item: list[int], text: list[int]) -> tuple[int, int]:
    """Least edit distance between ``item`` and any part of ``text``, and where that part ends (Myers)."""
    at: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        at[word] |= 1 << i
    top, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    plus, minus, score = full, 0, len(item)
    best = (score, 0)
    for end, word in enumerate(text, 1):
        same = at.get(word, 0)
        vertical = same | minus
        same |= (((same & plus) + plus) ^ plus) | minus
        up, down = minus | ~(same | plus) & full, plus & same
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
        best = min(best, (score, end))
    return best


class Items:
    """Benchmark items ready to be looked up."""

    def __init__(self, items: list[tuple[int, str]], rate: float):
        self.words: dict[str, int] = {}
        self.items: list[tuple[int, list[int], int]] = []
        pieces: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for key, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in _WORD.findall((text or "").lower())]
            if not ids:
                continue
            errors = int(rate * len(ids))
            cuts = [len(ids) * i // (errors + 1) for i in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[end - start].append((int(self._sums(np.array(ids[start:end], np.uint64), end - start)[0]), len(self.items), start))
            self.items.append((key, ids, errors))
        self.pieces = {}
        for length, rows in pieces.items():
            rows.sort()
            sums = np.array([r[0] for r in rows], np.uint64)
            marks = np.zeros(1 << 16, bool)
            marks[sums >> np.uint64(48)] = True
            self.pieces[length] = (sums, marks, rows)

    @staticmethod
    def _sums(ids: np.ndarray, length: int) -> np.ndarray:
        """A number for each run of ``length`` words."""
        total = np.zeros(max(0, len(ids) - length + 1), np.uint64)
        for i in range(length):
            total = (total + ids[i:i + len(total)]) * _STEP
            total ^= total >> np.uint64(29)
        return total

    def find(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text's place, item's key, first word, end, changed words) of the first match of each item in each text."""
        flat, starts = [], [0]
        for text in texts:
            flat.extend(map(self.words.get, _WORD.findall((text or "").lower())))
            starts.append(len(flat))
        ids = np.array([w or 0 for w in flat], np.uint64)
        bounds, hits = np.array(starts), []
        for length, (sums, marks, rows) in self.pieces.items():
            total = self._sums(ids, length)
            near = np.flatnonzero(marks[total >> np.uint64(48)])
            first, last = np.searchsorted(sums, total[near]), np.searchsorted(sums, total[near], "right")
            hit = first < last
            rows_of = np.searchsorted(bounds, near[hit], "right") - 1
            for place, row, a, b in zip(near[hit].tolist(), rows_of.tolist(), first[hit].tolist(), last[hit].tolist()):
                hits += [(row, rows[r][1], place - rows[r][2]) for r in range(a, b)]
        found, tried = set(), None
        for row, number, begin in sorted(hits):
            key, item, errors = self.items[number]
            low, high = max(begin - errors, starts[row]), min(begin + len(item) + errors, starts[row + 1])
            if (row, number) in found or tried == (row, number, low, high):
                continue
            tried = (row, number, low, high)
            changed, end = distance_at_best(item, ids[low:high].tolist())
            if changed <= errors:
                found.add((row, number))
                end += low - starts[row]
                yield row, key, max(0, end - len(item)), end, changed


def _searched(batch: pa.RecordBatch, column: int, items: Items) -> Iterator[tuple[int, int, int, int, int]]:
    """``items.find`` over a batch, a bounded number of characters at a time."""
    texts, first, size = [], 0, 0
    for row, text in enumerate(batch.column(column)):
        texts.append(text.as_py())
        size += len(texts[-1] or "")
        if size >= 4 * FLAT or row == batch.num_rows - 1:
            for place, *rest in items.find(texts):
                yield first + place, *rest
            texts, first, size = [], row + 1, 0


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark, ``ITEMS`` items at a time."""
    numbered = global_position(benchmark.select("item_id", "text"), ["item_id", "text"])
    for start in range(0, benchmark.count(), ITEMS):
        yield [(r.item_id, r.text) for r in numbered.filter(F.col("position").between(start + 1, start + ITEMS)).collect()]


def find_items(docs: DataFrame, benchmark: DataFrame, rate: float = ERROR_RATE, key: str = "doc_id") -> DataFrame:
    """One row for each document and benchmark item that it holds with at most ``rate`` of its words changed.

    ``first_word`` and ``end_word`` say where; documents or items without words match nothing.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, item_id long, first_word long, end_word long, changed_words long"
    found = docs.sparkSession.createDataFrame([], schema)
    for rows in _blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], rows=rows) -> Iterator[pa.RecordBatch]:
            items = Items(rows, rate)
            for batch in batches:
                hits = list(_searched(batch, 1, items))
                columns = [pa.array([h[i] for h in hits], pa.int64()) for i in range(5)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(columns[0]), *columns[1:]],
                                                 [key, "item_id", "first_word", "end_word", "changed_words"])
        found = found.unionByName(docs.select(key, "text").mapInArrow(run, schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """The documents that hold no benchmark item."""
    text = docs.columns.index("text")
    for rows in _blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], rows=rows) -> Iterator[pa.RecordBatch]:
            items = Items(rows, rate)
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[hit[0] for hit in _searched(batch, text, items)]] = False
                yield batch.filter(pa.array(clean))
        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_items(read(spark, location, "documents"), read(spark, location, "benchmark"))
