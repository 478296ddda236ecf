"""Second moments of groups far larger than a test can build, from their sums."""

from decimal import Decimal

import pytest

from benchscope.functions.moments import centred_sum
from benchscope.sources import datasets


@pytest.mark.parametrize("n,each", [(4, 10), (10_000_000_000, 5_000), (100_000_000, 10 ** 12)])
def test_sums_of_any_size_give_finite_moments(spark, n, each):
    # half of the values are each - 1, half each + 1: n * squares - sum * sum = n * n
    squares = n // 2 * ((each - 1) ** 2 + (each + 1) ** 2)
    row = spark.createDataFrame([(n, Decimal(squares), Decimal(n * each))],
                                "n bigint, squares decimal(38,0), total decimal(38,0)")
    found = row.select(centred_sum(row.n, row.squares, row.total, row.total)).first()[0]
    if n * squares < 10 ** 38:
        assert found == float(n) * n
    else:  # rounding of the factors is all that is lost
        assert abs(found - float(n) * n) <= 1e-15 * n * squares


def test_a_job_reads_its_own_version(spark, tmp_out, monkeypatch):
    write = datasets.write_version

    def and_then_another(df, base, name, *rest):
        path = write(df, base, name, *rest)
        write(spark.range(99), base, name)
        return path

    monkeypatch.setattr(datasets, "write_version", and_then_another)
    assert datasets.write_and_read(spark.range(3), tmp_out, "numbers").count() == 3
