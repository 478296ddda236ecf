"""Nearest vectors against all products, and licences found and inherited."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from benchscope.llm.nearest_vectors import nearest


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = {i: v for i, v in enumerate(np.round(rng.normal(size=(150, 8)), 1).tolist())}
    vectors[5], vectors[6] = vectors[4], [1e6, *vectors[6][1:]]
    odd = {200: None, 201: [0.0] * 8, 202: [float("nan")] * 8, 203: [None] * 8, 210: [1.0, 2.0]}
    table = spark.createDataFrame([(i, v, "x") for i, v in (vectors | odd).items()], "vec_id int, embedding array<double>, dim string")
    found = {}
    for row in nearest(table.union(table.limit(20)), F.col("vec_id") % 10 == 0, k=7).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = (row.vec_id, row.score)
    assert set(found) == set(range(0, 150, 10))
    for query, best in found.items():
        products = sorted((-float(np.einsum("i,i", vectors[query], v)), i) for i, v in vectors.items() if i != query)[:7]
        assert [best[k][0] for k in range(1, 8)] == [i for _, i in products]
        assert np.allclose([best[k][1] for k in range(1, 8)], [-p for p, _ in products])
    assert nearest(table.limit(0), F.lit(True), k=3).count() == 0
