"""Token counts from small files cut into blocks of every size."""

import numpy as np

from ledgerline.llm.token_files import count_tokens


def test_documents_across_blocks(spark, tmp_path):
    rng, files, want = np.random.default_rng(2), [], set()
    for n, ids in enumerate([[], [9], [1], [9, 9, 1, 2], [1] * 50, *[rng.integers(1, 12, rng.integers(1, 200)).tolist() for _ in range(12)]]):
        path = str(tmp_path / f"{n}.bin")
        np.array(ids, "<u2").tofile(path)
        files.append((path, 2 * len(ids)))
        start = document = 0
        for at, x in enumerate([*ids, None]):
            if x == 9 or x is None and start < at:
                want.add((path, document, start, at - start))
                start, document = at + 1, document + 1
    table = spark.createDataFrame(files, "path string, size long")
    for block in (2, 14, 1 << 20):
        assert {tuple(r) for r in count_tokens(table, 9, 2, block).collect()} == want
