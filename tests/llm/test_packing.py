"""Packing and token counts against the tokenizer itself and a plain best fit."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm.packing import best_fit, pack_documents, tokenizer_text

TEXTS = [None, "", "  ", "It's a Dog's life, don't <|endoftext|> you think?", "É à́ é ΣΑΣ 123 ***", "x" * 9000,
         "the cat sat on the mat " * 3000, "end.'s dogs'. (A)b-c...d é%%% %é… x2y \x7f A$$$ l'été Ünder_score",
         "one\x0btwo\x0cthree\x1cfour five"]


def test_pieces_hold_the_tokenizer_s_ids(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    rows = pack_documents(docs.unionByName(docs.limit(2))).collect()
    whole = Tokenizer.from_str(tokenizer_text())
    for i, text in enumerate(TEXTS):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        for r in mine:
            assert r.start == 4096 * r.piece and r.length == min(4096, len(ids) - r.start)
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
        assert {r.piece for r in mine} == set(range(-(-len(ids) // 4096)))
    assert pack_documents(docs.limit(0)).count() == 0


def plain_best_fit(sizes, room):
    gaps = []
    for size in sorted(sizes, reverse=True):
        fits = [g for g in gaps if g >= size]
        gap = min(fits) if fits else room
        if fits:
            gaps.remove(gap)
        gaps.append(gap - size)
    return len(gaps)


def test_sequences_are_gapless_and_about_as_few_as_one_by_one(spark):
    rng = random.Random(2)
    for sizes in ([min(100, int(rng.expovariate(1 / 30)) + 1) for _ in range(1500)], [34] * 300 + [1] * 200, [100] * 5 + [3]):
        df = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "id long, length long")
        rows = best_fit(df, room=100).collect()
        assert sorted(r.id for r in rows) == list(range(len(sizes)))
        by = {}
        for r in sorted(rows, key=lambda r: r.offset):
            assert by.get(r.sequence_id, 0) == r.offset
            by[r.sequence_id] = r.offset + r.length
        assert max(by.values()) <= 100
        assert len(by) <= 1.02 * plain_best_fit(sizes, 100) + 1, (len(by), plain_best_fit(sizes, 100))
