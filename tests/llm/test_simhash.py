"""SimHash groups against all pairs of small made-up texts."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.simhash import fingerprint, keep_one_of_each, near_duplicates, near_links


def plain(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reach(edges, nodes):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= (least[a], least[b]) != (low, low)
            least[a] = least[b] = low
    return least


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n", "One", "one two", "ONE two three", "É à"]
    for _ in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(3, 400))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
            texts.append("\n".join(words))
    return texts + texts[10:20]


def test_groups_match_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, component long, fingerprint string")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = [plain(t) for t in texts]
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints == [fingerprint(t) % (1 << 64) for t in texts]
    near = [(i, j) for i, p in enumerate(prints) for j, q in enumerate(prints) if i < j and (p ^ q).bit_count() <= 3]
    want = reach(near, range(len(texts)))
    assert {i: r.component_id for i, r in got.items()} == want
    kept = keep_one_of_each(docs.unionByName(docs.limit(3)).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))))
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(want.values()))
    assert kept.filter("doc_id is null").count() == 1 and kept.columns == docs.columns
    assert near_duplicates(docs.limit(0)).count() == 0


def test_no_near_pair_of_random_fingerprints_is_missed(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-2**62, 2**62, 400)
    flips = [int(b) ^ (1 << int(i)) ^ (1 << int(j)) ^ (1 << int(k)) for b in base for i, j, k in rng.integers(0, 62, (3, 3))]
    values = sorted({*map(int, base), *flips, 0, 1, 2, -1})
    got = connected_components(near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))).collect()
    x = np.array(values, np.int64).view(np.uint64)
    i, j = np.nonzero(np.bitwise_count(x[:, None] ^ x) <= 3)
    want = reach([(values[a], values[b]) for a, b in zip(i.tolist(), j.tolist())], values)
    assert {r.node: r.component for r in got} == {v: c for v, c in want.items() if sum(c == d for d in want.values()) > 1}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (150, 139)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}, 150: 100, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
