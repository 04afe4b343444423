"""Which tokens of two tokenizers cover the same text.

Documents are taken in blocks. Texts are cut before spaces that follow other
characters, where both tokenizers cut them anyway, and each different chunk of
a block is tokenized once. The spans that the tokenizers report are the coarse
cuts. A token that shares a character with its neighbour, or stands for a single
byte, has no span of its own: its end is counted from the last cut on by the
bytes of the tokens. Between two neighbouring ends, whichever tokenizer they
come from, lies the overlap of just one pair of tokens: a link.

How often two ids are linked in all documents is summed over the pairs of each
block, and comes back to the block, which adds it up for its documents.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm.bpe import CHUNK, byte_letters, tokenizer_text
from ledgerline.llm.words import read, rows_per_batch
from ledgerline.session import materialize

BLOCK_BYTES = 1 << 24
# Documents of about so many chunks are kept in one row.
SLICE_CHUNKS = 1 << 17
AT_ONCE = 1 << 14
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _flat(lists: list[list]) -> np.ndarray:
    return np.fromiter(itertools.chain.from_iterable(lists), np.int64)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` numbers from ``starts[i]`` on, for every i in turn."""
    last = np.cumsum(counts)
    return np.repeat(starts - last + counts, counts) + np.arange(last[-1] if len(last) else 0)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of ``counts[i]`` values for every i in turn."""
    total, last = np.concatenate([[0], np.cumsum(values)]), np.cumsum(counts)
    return total[last] - total[last - counts]


def token_ends(sizes: np.ndarray, begins: np.ndarray, ends: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where tokens of ``sizes`` bytes end, given their spans; chunk i has ``counts[i]`` of them and starts at ``starts[i]``."""
    if not len(sizes):
        return ends
    following = np.append(begins[1:], ends[-1])
    cut = (ends > begins) & (following >= ends)
    total = np.cumsum(sizes)
    first = (np.cumsum(counts) - counts)[counts > 0]
    # How far a place lies from the running sum of sizes: known at cuts and where chunks start, then kept.
    known, shift = np.where(cut, np.arange(1, len(sizes) + 1), 0), np.append(0, ends - total)
    shift_at_start = starts[counts > 0] - (total - sizes)[first]
    origin = np.repeat(first, counts[counts > 0])
    last = np.maximum.accumulate(known)
    inside = last > origin
    return total + np.where(inside, shift[last], np.repeat(shift_at_start, counts[counts > 0]))


class Pair:
    """Two tokenizers: a byte-level one (A) and a sentencepiece model (B), whose texts start with a space."""

    def __init__(self, tokenizer: str, model: bytes):
        self.a, self.b = Tokenizer.from_str(tokenizer), SentencePieceProcessor(model_proto=model)
        self.a.no_truncation(), self.a.no_padding()
        self.a.encode_special_tokens = True
        letters = byte_letters()
        in_a = {i: bytes(letters.get(c, 0) for c in token) for token, i in self.a.get_vocab(with_added_tokens=True).items()}
        self.a_tokens = [in_a.get(i, b"") for i in range(max(in_a) + 1)]
        self.b_tokens = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, t))) for t in (self.a_tokens, self.b_tokens))
        self.space = self.b.piece_to_id("▁")
        self.names = list(map(str, range(max(len(self.a_tokens), len(self.b_tokens)))))

    def align(self, chunks: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """For chunks that start with a space: a column for each with whether its tokens spell it and its ``COUNTS``,
        the groups of ids as text, and the A and B ids of all links in order."""
        body = [chunk.encode() for chunk in chunks]
        size = np.array(list(map(len, body)), np.int64)
        starts = np.cumsum(size) - size
        # Where each character starts, for spans counted in characters.
        places = np.append(np.flatnonzero(np.frombuffer(b"".join(body), np.uint8) & 0xC0 != 0x80), size.sum())
        letters = np.array(list(map(len, chunks)), np.int64)

        found = self.a.encode_batch(chunks, add_special_tokens=False)
        a, a_counts = _flat([f.ids for f in found]), np.array([len(f) for f in found], np.int64)
        spans = _flat(itertools.chain.from_iterable(f.offsets for f in found)).reshape(-1, 2)
        spans = places[spans + np.repeat(np.cumsum(letters) - letters, a_counts)[:, None]]
        a_ends = token_ends(self.a_sizes[a], spans[:, 0], spans[:, 1], a_counts, starts)

        found = self.b.encode([chunk[1:] for chunk in chunks], return_type="offset_mapping", return_bytes=True, num_threads=1)
        # A lone space is B's own leading space.
        found = [f if f["ids"] else {"ids": [self.space], "offsets": [(0, 0)]} for f in found]
        b, b_counts = _flat([f["ids"] for f in found]), np.array([len(f["ids"]) for f in found], np.int64)
        spans = _flat(itertools.chain.from_iterable(f["offsets"] for f in found)).reshape(-1, 2)
        spans = spans + np.repeat(starts + 1, b_counts)[:, None]
        b_ends = token_ends(self.b_sizes[b], spans[:, 0], spans[:, 1], b_counts, starts)

        good = self._spelled(self.a_tokens, a, a_counts, body) & self._spelled(self.b_tokens, b, b_counts, body)
        if not good.all():
            kept = np.repeat(good, a_counts)
            a, a_ends, a_counts = a[kept], a_ends[kept], a_counts * good
            kept = np.repeat(good, b_counts)
            b, b_ends, b_counts = b[kept], b_ends[kept], b_counts * good

        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        ends = ends[np.diff(ends, append=-1) != 0]
        at_a, at_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        both = (a_ends[at_a] == ends) & (b_ends[at_b] == ends) if len(ends) else np.zeros(0, bool)
        upto = np.searchsorted(ends, starts + size, "right")
        n_links = np.diff(upto, prepend=0)
        n_groups = _sums(both.astype(np.int64), n_links)
        return (np.stack([good, a_counts, b_counts, n_groups, n_links]), self._groups((a, at_a[both]), (b, at_b[both]), n_groups),
                a[at_a], b[at_b])

    @staticmethod
    def _spelled(tokens: list[bytes], ids: np.ndarray, counts: np.ndarray, body: list[bytes]) -> np.ndarray:
        words = list(map(tokens.__getitem__, ids.tolist()))
        if b"".join(words) == b"".join(body) and len(ids):
            return np.ones(len(body), bool)
        rest = iter(words)
        return np.array([b"".join(itertools.islice(rest, n)) == chunk for n, chunk in zip(counts.tolist(), body)], bool)

    def _groups(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n_groups: np.ndarray) -> list[str]:
        """For each chunk, its groups as ``a,a|b,b;``, from the ids of A and B and the last token of every group."""
        sides = []
        for ids, last in (a, b):
            words, stops = list(map(self.names.__getitem__, ids.tolist())), (last + 1).tolist()
            sides.append([words[i] if j - i == 1 else ",".join(words[i:j]) for i, j in zip([0, *stops], stops)])
        groups = [f"{x}|{y};" for x, y in zip(*sides)]
        stops = np.cumsum(n_groups).tolist()
        return ["".join(groups[i:j]) for i, j in zip([0, *stops], stops)]


@functools.lru_cache(maxsize=1)
def token_pair(tokenizer: str, model: bytes) -> Pair:
    """One for each Python worker, which runs many tasks."""
    return Pair(tokenizer, model)


def _slices(pair: Pair, texts: list[str]) -> Iterator[tuple[slice, dict]]:
    """The documents of a block in slices: their counts and groups, and how often each has which pair of ids.

    A pair is known by its place among the ``pairs`` of the block, which come with the last slice.
    """
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    parts = [np.array(list(map(numbers.__getitem__, CHUNK.split(" " + text))) if text else [], np.int32) for text in texts]
    chunks = list(numbers)
    counts, groups, a, b = zip(*(pair.align(chunks[i:i + AT_ONCE]) for i in range(0, max(len(chunks), 1), AT_ONCE)))
    del numbers, chunks
    counts, groups = np.concatenate(counts, axis=1), list(itertools.chain.from_iterable(groups))
    codes, links = np.unique(np.concatenate(a) * len(pair.b_tokens) + np.concatenate(b), return_inverse=True)
    first = np.cumsum(counts[4]) - counts[4]
    # A text with a chunk that its tokens don't spell has no tokens.
    parts = [part if counts[0][part].all() else part[:0] for part in parts]
    often = np.zeros(len(codes), np.int64)
    ends = np.flatnonzero(np.diff(np.cumsum(list(map(len, parts))) // SLICE_CHUNKS, append=-1)) + 1
    for start, end in zip([0, *ends.tolist()], ends.tolist()):
        sizes, flat = np.array(list(map(len, parts[start:end])), np.int64), np.concatenate(parts[start:end])
        own = links[_spread(first[flat], counts[4][flat])]
        n_links = _sums(counts[4][flat], sizes)
        # One number for each document and pair.
        found, times = np.unique(np.repeat(np.arange(end - start), n_links) * len(codes) + own, return_counts=True)
        document, place = np.divmod(found, max(len(codes), 1))
        often += np.bincount(own, minlength=len(codes))
        last = end == len(parts)
        yield slice(start, end), {name: _sums(row[flat], sizes) for name, row in zip(COUNTS, counts[1:])} | {
            "groups_sha256": [hashlib.sha256("".join(map(groups.__getitem__, part.tolist()))[:-1].encode()).hexdigest() if len(part) else ""
                              for part in parts[start:end]],
            "places": place.astype("<i4").tobytes(), "times": times.astype("<i4").tobytes(),
            "n_places": np.bincount(document, minlength=end - start).astype("<i4").tobytes(),
            "pairs": codes if last else codes[:0], "pair_counts": often if last else often[:0]}


def _aligned_slices(docs: DataFrame, tokenizer: str, model: bytes, key: str) -> DataFrame:
    """One row for each slice of documents."""
    sent = docs.sparkSession.sparkContext.broadcast((tokenizer, model))
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, size, number = [], [], 0, TaskContext.get().partitionId() << 32

        def done() -> Iterator[pa.RecordBatch]:
            for rows, found in _slices(token_pair(*sent.value), texts):
                columns = {"block": pa.array([number]), key: pa.array([keys[rows]], pa.list_(key_type))} | {
                    name: pa.array([value]) if isinstance(value, bytes) else pa.array([value], pa.list_(
                        pa.string() if name == "groups_sha256" else pa.int64())) for name, value in found.items()}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        for batch in batches:
            key_type = batch.schema.types[0]
            for one, text in zip(batch.column(0), batch.column(1)):
                keys.append(one.as_py())
                texts.append((text.as_py() or b"").decode("utf-8", "replace"))
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield from done()
                    keys, texts, size, number = [], [], 0, number + 1
        if keys:
            yield from done()

    longs = ", ".join(f"{name} array<long>" for name in COUNTS)
    return docs.select(key, F.col("text").cast("binary")).mapInArrow(
        run, f"block long, `{key}` array<{kind}>, {longs}, groups_sha256 array<string>, places binary, times binary, n_places binary, "
             "pairs array<long>, pair_counts array<long>")


def _add_up(slices: DataFrame, key: str, kind: str) -> DataFrame:
    """The documents of slices whose ``found`` holds place, count and rank of the pairs of ids in their block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            column = {name: row.column(i) for i, name in enumerate(row.schema.names)}
            places, times, n_places = (np.frombuffer(column[name][0].as_py(), "<i4") for name in ("places", "times", "n_places"))
            found = column["found"].flatten()
            values = np.zeros((2, len(found)), np.int64)
            values[:, found.field("place").to_numpy()] = found.field("best").cast(pa.int64()), found.field("count")
            sums = [_sums(value[places] * times, n_places) for value in values]
            yield pa.RecordBatch.from_arrays(
                [*(column[name].flatten() for name in (key, *COUNTS)), *map(pa.array, sums), column["groups_sha256"].flatten()],
                [key, *COUNTS, "n_best", "count_sum", "groups_sha256"])

    longs = ", ".join(f"{name} long" for name in [*COUNTS, "n_best", "count_sum"])
    return slices.mapInArrow(run, f"`{key}` {kind}, {longs}, groups_sha256 string")


def align_tokens(docs: DataFrame, tokenizer: str | None = None, model: str | None = None, key: str = "doc_id") -> DataFrame:
    """How the tokens of two tokenizers cover each document's text.

    ``tokenizer`` is a byte-level tokenizer file (A), ``model`` a sentencepiece file (B); both default to files in the
    folder TOKENIZER_DIR. One row for each row of ``docs``: numbers of tokens, of groups (the text between places where
    tokens of both end) and of links (pairs of tokens that overlap); ``n_best``, the links whose pair of ids is the one
    most often linked in all documents among those with its B id, ties included; ``count_sum``, how often its links'
    pairs are linked in all documents, added up; and a digest of the groups. Texts that are missing, empty or not
    spelled by their tokens have no tokens: zeros and an empty digest. Repeated rows count as often as they stand there.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(model or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model_bytes = file.read()
    size_b = SentencePieceProcessor(model_proto=model_bytes).get_piece_size()
    slices = materialize(_aligned_slices(docs, tokenizer_text(tokenizer), model_bytes, key), "aligned-slices")
    pairs = slices.select("block", F.posexplode(F.arrays_zip("pairs", "pair_counts")).alias("place", "pair")).select(
        "block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.pair_counts").alias("count"))
    totals = materialize(pairs.groupBy("pair").agg(F.sum("count").alias("count")), "pair-counts")
    # One row for each id of B at most.
    most = totals.groupBy((F.col("pair") % size_b).alias("b")).agg(F.max("count").alias("most"))
    ranked = totals.join(F.broadcast(most), F.col("pair") % size_b == F.col("b")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    found = (pairs.drop("count").join(ranked, "pair").groupBy("block")
                  .agg(F.collect_list(F.struct(F.col("place").cast("int").alias("place"), "count", "best")).alias("found")))
    whole = slices.drop("pairs", "pair_counts").join(found, "block", "left").withColumn("found", F.coalesce("found", F.array()))
    with rows_per_batch(docs.sparkSession, 1):
        return materialize(_add_up(whole, key, docs.schema[key].dataType.simpleString()), "aligned")


def document_alignments(spark: SparkSession, location: str) -> DataFrame:
    """Every document under the byte-level and the sentencepiece tokenizer."""
    return align_tokens(read(spark, location, "documents"))
