"""Tokens of two tokenizers on one text, against whole texts taken pair by pair."""

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import alignment
from ledgerline.llm.alignment import align_tokens
from ledgerline.llm.bpe import byte_letters, tokenizer_text

TEXTS = [None, "", " ", "  ", "a ", " a  b   c ", "It's <|endoftext|> </s> plain.", "tab\t x \n\n y\r\n", "été 漢字 𝔘𝔘 🙂👩‍👩‍👧 ﬁ \x00\x1c\x85\xa0 z",
         "a ▁ b", "one two▁", "漢" * 50, "the cat sat on the mat. " * 400, "x" * 3000]


def plain(texts):
    """Every text whole, every pair of tokens compared."""
    a_side, letters = Tokenizer.from_str(tokenizer_text()), byte_letters()
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows, links = [], []

    def spans(ids, words):
        at, out = 0, []
        for i, word in zip(ids, words):
            out.append((i, at, at + len(word)))
            at += len(word)
        return out, b"".join(words)

    for text in texts:
        full = " " + (text or "")
        found = a_side.encode(full, add_special_tokens=False)
        a, spelled_a = spans(found.ids, [bytes(letters[c] for c in t) for t in found.tokens])
        ids = b_side.encode(text or "")
        b, spelled_b = spans(ids, [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else
                                   b_side.id_to_piece(i).replace("▁", " ").encode() for i in ids])
        if not text or spelled_a != full.encode() or spelled_b != full.encode():
            rows.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [(",".join(str(i) for i, s, e in a if low <= s and e <= high) + "|" + ",".join(str(i) for i, s, e in b if low <= s and e <= high))
                  for low, high in zip([0, *cuts], cuts)] if len(text) < 5000 else None
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else None
        rows.append((len(a), len(b), len(cuts), len(links[-1]), digest))
    count = Counter(pair for one in links for pair in one)
    best = {}
    for (_, j), n in count.items():
        best[j] = max(best.get(j, 0), n)
    return [(*row[:4], sum(count[p] == best[p[1]] for p in one), sum(count[p] for p in one), row[4]) for row, one in zip(rows, links)]


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, block int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs).collect()}
    assert len(got) == len(texts)
    for i, row in enumerate(plain(texts)):
        assert got[i][:6] == row[:6], (texts[i], got[i], row)
        assert row[6] is None or got[i][6] == row[6]


def test_links_and_groups_equal_a_plain_comparison(spark):
    check(spark, TEXTS + ["the cat", "the cat"])


def test_random_texts_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(alignment, "AT_ONCE", 7)
    monkeypatch.setattr(alignment, "SLICE_CHUNKS", 20)
    rng = random.Random(3)
    check(spark, ["".join(rng.choice("  \n\t'sthern,.1é漢字𝔘́ ab") for _ in range(rng.randrange(1, 80))) for _ in range(150)])


def test_empty_tables_and_missing_keys(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string")
    assert sorted(r.n_a for r in align_tokens(docs).collect()) == [0, 2]
    assert align_tokens(docs.limit(0)).count() == 0
