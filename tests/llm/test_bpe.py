"""Byte-level BPE against the tokenizers library."""

import random

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm.bpe import ByteBpe, decode_ids, encode_texts, tokenizer_text

TEXTS = [None, "", " ", "  two  spaces ", "It's we'll 'sure' <|endoftext|> done<|endoftext|>", "tabs\t\tand\r\n lines \n\n x",
         "été 漢字 🙂👩‍👩‍👧 \x00\x1c\x85\xa0", "x" * 70000, "no spaces,just;marks!" * 3000, "á́ b"]


def library(text):
    return np.array(Tokenizer.from_str(tokenizer_text()).encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_ids_equal_the_library_s_and_decode_to_the_text(spark):
    docs = spark.createDataFrame([(i, t, b"x", "y") for i, t in enumerate(TEXTS)] + [(None, "a b", b"", ""), (1, "twice", b"", "")],
                                 "doc_id long, text string, ids binary, decoded string")
    encoded = encode_texts(docs)
    assert encoded.columns == ["doc_id", "ids"]
    rows = decode_ids(encoded).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = {None: "a b"}.get(row.doc_id, "twice") if row.doc_id is None or row.decoded == "twice" else TEXTS[row.doc_id]
        assert bytes(row.ids) == library(text)
        assert row.decoded == (text or "")
    assert decode_ids(encode_texts(docs.limit(0))).count() == 0


def test_missing_ids_and_broken_characters(spark):
    ids = ByteBpe(tokenizer_text()).encode("漢")
    rows = decode_ids(spark.createDataFrame([(1, ids[:4]), (2, None), (3, b"")], "doc_id long, ids binary")).collect()
    tokenizer = Tokenizer.from_str(tokenizer_text())
    assert {r.doc_id: r.decoded for r in rows} == {1: tokenizer.decode(np.frombuffer(ids[:4], "<u4").tolist()), 2: None, 3: ""}


def test_random_words_merge_as_in_the_library(spark):
    rng, bpe, tokenizer = random.Random(5), ByteBpe(tokenizer_text(), size=500), Tokenizer.from_str(tokenizer_text())
    for size in [3, 20, 63, 64, 65, 66, 300] * 60:
        text = "".join(rng.choice("  \n'stheran.,1é漢") for _ in range(size))
        joined = text.replace(" ", "").replace("\n", "")
        for t in (text, joined):
            assert np.frombuffer(bpe.encode(t), "<u4").tolist() == tokenizer.encode(t, add_special_tokens=False).ids
        parts = [bpe.first[b] for b in joined.encode()]
        assert bpe.short(list(parts)) == bpe.long(list(parts))
    assert len(bpe) <= 600 and bpe.encode("") == b""
