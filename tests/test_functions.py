import random

from pyspark.sql import functions as F
from benchscope.functions.rounding import r2, r3


def test_rounding_matches_python_round(spark):
    rng = random.Random(7)
    values = [0.125, 2.675, 2.665, 1.005, -0.001, 0.0005, 0.0015, -2.675, 1e20, 0.0, -0.0]
    values += [k / 1000 for k in range(-3000, 3000)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(5000)]
    values += [rng.random() * 10 ** rng.randint(-6, 9) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", r2(F.col("x")).alias("a"), r3(F.col("x")).alias("b")).collect()
    for row in rows:
        assert row.a == round(row.x, 2) + 0.0, row.x
        assert row.b == round(row.x, 3) + 0.0, row.x


def test_rounding_fixture_values(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (2.665,), (1.005,), (None,)], "x double")
    got = [r[0] for r in df.select(r2(F.col("x"))).collect()]
    assert got == [0.12, 2.67, 2.67, 1.0, None]
