"""Best stretches against a plain search, and toxicity on held-out documents."""

import random
import time

from pyspark.sql import functions as F

from ledgerline.llm.toxicity import COST, best_stretches, score_texts, toxic_documents


def test_the_best_stretch_is_found():
    rng = random.Random(6)
    for _ in range(200):
        marks = sorted({rng.randrange(60): rng.choice([1.0, 2.0, 4.0]) for _ in range(rng.randrange(1, 12))}.items())
        values = [dict(marks).get(i, -COST) for i in range(61)]
        best = max(sum(values[a:b]) for a in range(61) for b in range(a + 1, 62))
        got = best_stretches(marks)
        assert abs(max(s for *_, s in got) - best) < 1e-9
        assert all(a[1] <= b[0] for a, b in zip(got, got[1:])) and all(abs(sum(values[a:b]) - s) < 1e-9 for a, b, s in got)


def test_time_grows_with_the_number_of_marks():
    def seconds(n):
        marks = [(400 * i, 1.0) for i in range(n)]
        start = time.process_time()
        assert len(best_stretches(marks)) == n
        return time.process_time() - start
    assert seconds(160_000) < 40 * max(0.01, seconds(10_000))  # 256 times as long if every mark looked at all earlier ones


def test_every_part_of_a_long_word_is_scored(spark):
    # "schuft" stands for an insult inside compounds and in text without spaces.
    rows = [(1, "Ein Oberschuft!"), (2, "x" * 3000 + "schuft" + "y" * 3000), (3, "x" * 6006), (4, None), (5, "ab " * 50_000 + "schuft")]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), {"schuf": 20.0}).collect()}
    assert all(got[i].score > 0.9 for i in (1, 2, 5)) and got[3].score == got[4].score == 0
    texts = dict(rows)
    assert all("schuf" in texts[i][p.start:p.end] for i in (1, 2, 5) for p in got[i].passages)


def test_held_out_documents_are_judged(spark, tmp_path):
    rng = random.Random(9)
    rows, labels = [(-1, None, "x"), (-2, "", "x"), (None, "word", "x")], []
    for i in range(900):  # made-up texts; "grum" and "blek" stand for insults
        words = [f"plain{chr(97 + rng.randrange(26))}" for _ in range(rng.randrange(20, 200))]
        if i % 5 == 0:
            words[3:3] = ["Grum", "you", "blek!"]
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(i % 5 == 0)))
    spark.createDataFrame(rows, "doc_id long, text string, score string").write.parquet(str(tmp_path / "documents.parquet"))
    labels += [(0, 0), (None, 1), (1, None)]  # a second label, and labels that say nothing
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = toxic_documents(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    assert all(r.predicted == int(r.doc_id % 5 == 0) for r in got if r.doc_id is not None and r.doc_id >= 0)
    assert all(r.score == 0 for r in got if r.doc_id is None or r.doc_id < 0)
    assert 200 < sum(r.held_out for r in got) < 400
