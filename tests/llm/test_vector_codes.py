"""Vector codes against plain nested loops."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobscope.llm import jobs, vector_codes


@pytest.mark.parametrize("count,entries,width,spread", [(1, 1, 4, 30), (5, 3, 2, 3), (700, 64, 4, 3), (5000, 61, 3, 40)])
def test_nearest_entries_are_exact(count, entries, width, spread):
    draw = np.random.default_rng(count)
    points, books = (np.floor(draw.normal(size=(4, n, width)) * spread).astype(np.int64) for n in (count, entries))
    codes, counts, sums = vector_codes.nearest_entries(points, books)
    want = ((points[:, :, None] - books[:, None]) ** 2).sum(axis=3).argmin(axis=2)
    assert (codes == want).all()
    for p in range(4):
        assert (counts[p] == np.bincount(want[p], minlength=entries)).all()
        assert all((sums[p, e] == points[p][want[p] == e].sum(axis=0)).all() for e in range(entries))


def _expected(rows, parts=16, entries=64, rounds=2):
    kept = sorted((r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in rows
                  if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for _, v in kept:
                groups[nearest(cut(v, p), book)[1]].append(cut(v, p))
            books[p] = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(book)]
    found = {i: [nearest(cut(v, p), books[p]) for p in range(parts)] for i, v in kept}
    return books, {i: ("".join(f"{c:02x}" for _, c in f), sum(d for d, _ in f)) for i, f in found.items()}


def test_sample_table(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    _, want = _expected(rows)
    got = jobs.embedding_codes(spark, root).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    label = {r.vec_id: r.label for r in rows}
    sums = defaultdict(int)
    for r in got:
        sums[label[r.vec_id]] += r.error
    assert all(r.label_error == sums[label[r.vec_id]] for r in got)


def test_odd_rows(spark):
    # Made up for the test: null, empty, short and infinite vectors, repeated and null ids, a clashing column.
    vectors = [None, [], [1.0], [1.0, None, 0.0, 0.0], [1.0, math.inf, 0.0, 0.0], [0.5, -0.001, 2.0, 3.0]] * 3
    rows = spark.createDataFrame([(None if i > 15 else i % 6, v, "x") for i, v in enumerate(vectors)],
                                 "vec_id bigint, embedding array<double>, code string")
    codes, books = vector_codes.compress(rows, parts=2)
    got = codes.collect()
    assert [r.code for r in got] == [b"\0\0"] * 3 and {r.rest.code for r in got} == {"x"}
    assert vector_codes.decode(got[0].code, books).tolist() == [0.5, -0.00390625, 2.0, 3.0]
    none, no_books = vector_codes.compress(rows.limit(0))
    assert none.count() == 0 and no_books is None
    with pytest.raises(Exception, match="can't be compressed exactly"):
        vector_codes.compress(rows.withColumn("embedding", F.array(F.lit(1e9))), parts=1)[0].collect()
