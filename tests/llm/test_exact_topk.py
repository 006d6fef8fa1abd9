"""The best matches of vectors against all scores."""

import numpy as np
from pyspark.sql import functions as F

from martwright.llm.exact_topk import best_matches, quantized

SCHEMA = "vec_id long, embedding array<double>, score int, rank string"


def all_scores(vectors, every, k):
    found = []
    for i, v in vectors.items():
        if i % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in vectors.items() if j != i)
            found += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scores[:k])]
    return sorted(found)


def test_matches_equal_a_ranking_of_all_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=7).round(1).tolist()) for i in range(150)]
    rows += [(i, [0.5] * 7) for i in range(150, 230)]  # many copies, with ties beyond k
    odd = [(900, None), (901, [1.0, None] + [0.0] * 5), (902, [float("nan")] * 7), (903, [float("inf")] * 7), (None, [9.0] * 7)]
    short = [(1000, [2.0, -1.0]), (1001, [])]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd + short], SCHEMA)
    vectors = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows + short}
    for k, slices, blocks in ((5, 3, (16, 40)), (20, 1, (1024, 2048)), (400, 4, (7, 50))):
        got = best_matches(df.select("*", quantized(F.col("embedding")).alias("vector")), F.col("vec_id") % 10 == 0, k, slices, *blocks)
        assert sorted(map(tuple, got.collect())) == all_scores(vectors, 10, k)


def test_tables_without_vectors_or_queries_give_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0], 1, "x")], SCHEMA).select("*", quantized(F.col("embedding")).alias("vector"))
    for rows in (df, df.limit(0)):
        assert best_matches(rows, F.col("vec_id") == 2).count() == 0
    assert best_matches(df, F.lit(True)).count() == 0  # it has no other vector to match


def test_large_components_stay_exact(spark):
    big = spark.createDataFrame([(0, [2.0**21, 1.0]), (1, [2.0**21, 3.0]), (2, [1e300, 0.0])], "vec_id long, embedding array<double>")
    got = best_matches(big.select("vec_id", quantized(F.col("embedding")).alias("vector")), F.col("vec_id") == 0, 2).collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, 2**27 * 2**28), (1, 2**54 + 64 * 192)]
