"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits, taken by majority from the hashes of all word
shingles of a text. Two texts are linked when their fingerprints differ in at
most ``radius`` bits. Every such pair of fingerprints is found: fingerprints
are kept in tiles by the population counts of their four quarters, and tiles
whose counts differ by more than ``radius`` in total are never compared, as no
pair between them can be near enough.

Equal fingerprints are one node from the start, however many documents share
them, and each task keeps only the links that join something new, so large
groups of copies never turn into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.words import keep_rows, read
from ledgerline.session import materialize

QUARTERS = [f"q{i}" for i in range(4)]
# Fingerprints in a block; a comparison of two blocks works on strips of at most STRIP pairs.
BLOCK = 4096
STRIP = 1 << 20
_SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of the shingles of a text's words, ASCII letters in lower case; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(min(shingle, len(words)))])
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(_SEED))
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        part = np.fromiter(hashes, np.uint64, min(1 << 16, count - start))
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count).view(np.int64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(``key``, ``fingerprint`` long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], [key, "fingerprint"])
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, fingerprint long")


def _groups(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The smallest member of each node's group, for nodes 0 to ``size`` linked by ``left`` and ``right``."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if np.array_equal(before, label):
            return label


def _new_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links between the two blocks of each row, without those that join nothing new in this task."""
    above: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    for batch in batches:
        a, b = batch.column(0), batch.column(1)
        x_all, y_all = (c.values.to_numpy(zero_copy_only=False).view(np.uint64) for c in (a, b))
        x_at, y_at = (c.offsets.to_numpy() for c in (a, b))
        found: list[tuple[int, int]] = []
        for row in range(batch.num_rows):
            x, y = x_all[x_at[row]:x_at[row + 1]], y_all[y_at[row]:y_at[row + 1]]
            step = max(1, STRIP // max(1, len(y)))
            for start in range(0, len(x), step):
                strip = x[start:start + step]
                apart = np.bitwise_count(strip[:, None] ^ y)
                i, j = np.nonzero((apart <= radius) & (apart > 0))
                if not len(i):
                    continue
                nodes, at = np.unique(np.concatenate([strip[i], y[j]]), return_inverse=True)
                label = _groups(at[:len(i)], at[len(i):], len(nodes))
                for node, least in zip(nodes.view(np.int64).tolist(), nodes[label].view(np.int64).tolist()):
                    p, q = root(node), root(least)
                    if p != q:
                        above[p] = q
                        found.append((node, least))
        if len(above) > 1 << 20:
            above.clear()
        yield pa.RecordBatch.from_pydict({"a": pa.array([f[0] for f in found], pa.int64()),
                                          "b": pa.array([f[1] for f in found], pa.int64())})


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct values of ``fingerprint`` at most ``radius`` bits apart."""
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF)).alias(q)
              for i, q in enumerate(QUARTERS)]
    tiled = prints.select("fingerprint").distinct().select("fingerprint", *counts)
    # At most 17^4 tiles exist, so their sizes fit any task.
    sizes = tiled.groupBy(*QUARTERS).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    tiles = materialize(
        tiled.join(F.broadcast(sizes), QUARTERS)
             .withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")))
             .groupBy(*QUARTERS, "block").agg(F.collect_list("fingerprint").alias("prints")), "tiles")
    # One of each two opposite steps, so that two tiles meet once.
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s >= (0,) * 4]
    step = F.explode(F.array(*[F.struct(*[F.lit(v).alias(q) for q, v in zip(QUARTERS, s)]) for s in steps]))
    near = (tiles.select(*QUARTERS, F.col("block").alias("from_block"), F.col("prints").alias("from_prints"), step.alias("step"))
                 .withColumn("itself", F.greatest(*[F.abs(f"step.{q}") for q in QUARTERS]) == 0)
                 .select("from_block", "from_prints", "itself", *[(F.col(q) + F.col(f"step.{q}")).alias(q) for q in QUARTERS])
                 .join(F.broadcast(sizes.select(*QUARTERS)), QUARTERS, "left_semi"))
    pairs = near.join(tiles, QUARTERS).filter(~F.col("itself") | (F.col("from_block") <= F.col("block")))
    return pairs.select("from_prints", "prints").mapInArrow(lambda b: _new_links(b, radius), "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """(``key``, ``fingerprint``, ``component_id``) of every row.

    ``component_id`` is the smallest key that can be reached over links, the
    row's own included. Rows without a key take part and name no component;
    repeated rows and texts without words are linked like all others.
    """
    prints = materialize(fingerprints(docs, key, text, shingle), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min(key).alias("least"))
    groups = connected_components(near_links(prints, radius))
    named = nodes.join(groups, F.col("node") == F.col("fingerprint"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = named.select("fingerprint", "component").join(least, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every group of near duplicates, that with the smallest ``doc_id``."""
    groups = near_duplicates(docs)
    return keep_rows(docs, groups.filter(F.col("doc_id") == F.col("component_id")))


def document_groups(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    groups = near_duplicates(read(spark, location, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
