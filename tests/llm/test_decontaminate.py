"""Benchmark items planted in made-up texts, found with changed, lost and added words."""

import random

from ledgerline.llm.decontaminate import distance_at_best, drop_leaks, find_items


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        old, row = row, [i] + [0] * len(text)
        for j, b in enumerate(text, 1):
            row[j] = min(old[j] + 1, row[j - 1] + 1, old[j - 1] + (a != b))
    return min(row)


def test_distance_equals_the_table_method():
    rng = random.Random(1)
    for _ in range(400):
        item = [rng.randrange(4) for _ in range(rng.randrange(1, 80))]
        text = [rng.randrange(5) for _ in range(rng.randrange(0, 90))]
        assert distance_at_best(item, text)[0] == plain_distance(item, text)


def test_changed_items_are_found_and_others_left(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(300)}"
    items = [(i, " ".join(word() for _ in range(rng.randrange(8, 60)))) for i in range(40)] + [(98, None), (99, "?!"), (97, "")]
    rows, want = [(0, None), (1, ""), (2, "w1")], set()
    for n in range(3, 160):
        text = [word() for _ in range(rng.randrange(0, 300))]
        if n % 2:
            key, item = items[rng.randrange(40)]
            words = item.upper().split()
            for _ in range(int(0.15 * len(words))):
                at = rng.randrange(len(words))
                words[at:at + 1] = rng.choice([["new"], [], [words[at], "added"]])
            at = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
            text[at:at] = [w + "," for w in words]
            want.add((n, key))
        rows.append((n, "\n".join(text)))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_items(docs, benchmark).collect()}
    assert got == want
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == {n for n, _ in rows} - {n for n, _ in want}
    assert find_items(docs, benchmark.limit(0)).count() == 0 and find_items(docs.limit(0), benchmark).count() == 0
