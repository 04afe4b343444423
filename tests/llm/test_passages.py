"""Shared passages planted in made-up texts."""

import random

from ledgerline.llm.passages import chains, cut_repeats, seeds, shared_passages


def test_chains_rise_on_both_sides_and_use_every_match():
    rng = random.Random(3)
    for _ in range(50):
        points = [(rng.randrange(2000), rng.randrange(2000)) for _ in range(60)] + [(i * 40, i * 40 + 7) for i in range(20)]
        got = chains(points)
        assert sorted(p for c in got for p in c) == sorted(set(points))
        assert all(a[0] < b[0] and a[1] < b[1] for c in got for a, b in zip(c, c[1:]))
    assert max(map(len, chains([(i * 40, i * 40 + 7) for i in range(20)] + [(100, 9000)]))) == 20


def test_planted_passages_are_found_and_cut(spark):
    rng = random.Random(8)
    count = iter(range(10 ** 7))
    fresh = lambda n: [f"éw{next(count)}" for _ in range(n)]
    shared = [fresh(n) for n in (51, 60, 200)]
    docs, planted = [(0, None), (1, ""), (2, " ".join(fresh(500)))], {}
    for doc in range(3, 63):
        which = doc % 4
        words = fresh(rng.randrange(0, 90))
        if which < 3:
            part = list(shared[which])
            if doc > 6 and doc % 5 == 0:
                part[rng.randrange(10, len(part) - 10)] = "changed"
            words = words + part + fresh(rng.randrange(0, 90))
            planted[doc] = which
        docs.append((doc, "\n ".join(words)))
    copy = docs[6][1]
    docs += [(70, copy), (71, copy.replace("w", "W")), (70, copy), (None, copy)]
    table = spark.createDataFrame([(d, t, len(t or ""), "x") for d, t in docs], "doc_id long, text string, n_chars int, source_id string")
    got = shared_passages(table).collect()
    texts = dict(docs)
    firsts = {w: min(d for d in planted if planted[d] == w) for w in range(3)}
    later = {d for d in planted if d != firsts[planted[d]]}
    assert {r.doc_id for r in got} == later | {70, 71}
    for r in got:
        body = texts[r.doc_id].encode()[r.start:r.end].decode().lower().split()
        there = texts[r.source_id].encode()[r.source_start:r.source_end].decode().lower().split()
        assert r.source_id < r.doc_id and len(body) == r.words >= 50 and len(set(body) & set(there)) >= len(body) - 2
    rest = {r.doc_id: r for r in cut_repeats(table).collect() if r.doc_id is not None}
    assert set(rest) >= set(texts) - {70, 71, None} - {d for d in later if len(texts[d].split()) < 210} and not {70, 71} & set(rest)
    for w, words in enumerate(shared):
        held = {d: len(set(words) & set((r.text or "").split())) for d, r in rest.items()}
        assert held[firsts[w]] >= len(words) - 1 and all(n <= 5 for d, n in held.items() if d != firsts[w])
    assert rest[2].text == texts[2] and rest[0].text is None and rest[1].text == ""
    assert all(r.n_chars == len(r.text or "") or r.text is None for r in rest.values())
    assert shared_passages(table.limit(0)).count() == 0 and cut_repeats(table.limit(0)).count() == 0


def test_a_passage_is_found_whose_lines_stand_first_in_other_documents(spark):
    # Made-up words: three documents with one common line each, and two with all three lines in a row.
    around = lambda doc, text: f"{' '.join(f'a{doc}x{i}' for i in range(40))} {text} {' '.join(f'b{doc}x{i}' for i in range(40))}"
    for n in range(1000):
        lines = [" ".join(f"line{n}x{k}word{i}" for i in range(25)) for k in range(3)]
        docs = [(i + 1, around(i + 1, text)) for i, text in enumerate([*lines, " ".join(lines), " ".join(lines)])]
        found = [set(seeds(text.encode())[0].tolist()) for _, text in docs]
        if found[3] & found[4] <= found[0] | found[1] | found[2]:  # no seed of the passage stands across two lines
            break
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = shared_passages(table).collect()
    assert [(r.doc_id, r.source_id, r.words) for r in got] == [(5, 4, 75)]
    assert docs[4][1][got[0].start:got[0].end] == " ".join(lines)
    assert {r.doc_id: r.text.split() for r in cut_repeats(table).collect()}[5] == around(5, "").split()


def test_a_word_said_over_and_over_is_covered_to_its_end(spark):
    # Made-up words: one text says a word 54 times, a later one 127 times.
    docs = [(1, "a b " + "ha " * 54 + "c d"), (2, "e f " + "ha " * 127 + "g h")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: r.text.split() for r in cut_repeats(table).collect()}[2] == "e f g h".split()
