"""Quality statistics against a plain count of each text."""

import collections
import re

from ledgerline.llm import quality
from pyspark.sql import functions as F

# Made-up texts: prose, repeats, symbols, odd spaces and nothing at all.
TEXTS = [None, "", " \n\t ", "one", "a b c a b c", "a a a a a", "x y z w\x0bv\x0c", "l one\nl one\n \n\nl one\nm",
         "the cat sat on the mat " * 40, " ".join(f"word{i}" for i in range(80)), "### $$ <b> | & " * 30,
         " ".join(f"word{i * i % 9973}" for i in range(3000)), "É à " * 3 + "fin", "UP " * 3 + " ".join(f"LOUD{i}" for i in range(70)),
         " ".join(f"word{i}" for i in range(80))]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = collections.Counter(windows)
    places = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(places), n < 50 or 100 * len(places) > 50 * n)


def test_statistics_match_a_plain_count(spark, tmp_path):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, words string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in quality.document_quality(spark, str(tmp_path)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert tuple(got[i])[1:7] == plain(text), (i, text and text[:40])
    assert {i for i, r in got.items() if r.kept} == {9, 11, 14}


def test_the_order_of_the_rules_never_changes_the_verdict(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    every = quality.BASE_RULES + quality.RULES
    assert sorted(r.name for r in quality.rank_rules(docs, every)) == sorted(r.name for r in every)
    words = quality.words_of(F.col("text"))
    for rules in (every, every[::-1]):
        assert {r.doc_id for r in docs.filter(quality.passes(F.col("text"), words, list(rules))).collect()} == {9, 11, 14}
    assert quality.keep_good(docs).count() == 3
    assert quality.keep_good(docs.limit(0)).count() == 0
