import numpy as np

from benchscope.operators.distribution import VALUE_BLOCK, nearest_rank_percentiles


def test_percentiles_over_many_value_blocks(spark):
    rng = np.random.default_rng(3)
    groups = {1: rng.integers(0, 60_000, 6000), 2: np.repeat(7, 500), 3: np.array([VALUE_BLOCK - 1, VALUE_BLOCK])}
    rows = [(key, int(value)) for key, values in groups.items() for value in values] + [(1, None), (4, None)]
    found = nearest_rank_percentiles(spark.createDataFrame(rows, "k int, v long"), ["k"], "v", [50, 99]).collect()
    assert {row.k: (row.n, row.p50, row.p99, row.max) for row in found} == {
        key: (len(values), *(sorted(values)[-(-q * len(values) // 100) - 1] for q in (50, 99)), max(values))
        for key, values in groups.items()}
