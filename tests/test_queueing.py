import numpy as np
import pytest

from benchscope.operators import queueing
from benchscope.plans import reports
from tests.helpers import ts, write_tables


def _sheet(report_id, engine, conns, lat, tps, layout="ui"):
    ui = layout == "ui"
    return (report_id, layout, engine, conns if ui else None, None if ui else conns, lat, tps,
            10.0, 100.0 if ui else None, 99.0, ts(0))


def test_curve_points_for_mu_1050(spark):
    rates = spark.createDataFrame([("A", 1050.0), ("C", 0.0)], "engine string, mu double")
    rows = {r.point: (r.rho, r.model_latency_ms, r.throughput_tps)
            for r in queueing.mm1_curve(rates, ["engine"]).collect()}
    assert len(rows) == 50
    assert rows[1] == (0.019, 0.97, 19.95)
    assert rows[25] == (0.475, 1.81, 498.75)
    assert rows[50] == (0.95, 19.05, 997.5)
    lat = [rows[i][1] for i in range(1, 51)]
    assert lat == sorted(lat)


def test_worked_model_example(spark):
    sheets = [_sheet(1, "A", 1, 2.0, 400.0), _sheet(1, "A", 10, 8.5, 1000.0),
              _sheet(1, "B", 1, 4.0, 200.0), _sheet(1, "B", 10, 0.0, 2000.0, layout="cli"),
              _sheet(1, "C", 1, 0.0, 0.0)]
    folder = write_tables(spark, run_reports=sheets)
    rates = {r.engine: r.mu for r in reports.report_service_rates(spark, folder).collect()}
    assert rates == {"A": 1000.0 * 1.05, "B": 2000.0 * 1.05, "C": 0.0}
    points = sorted((r.engine, r.connections, r.rho, r.model_latency_ms, r.residual_ms, r.note)
                    for r in reports.report_model_points(spark, folder).collect())
    assert points == [("A", 1, 0.381, 1.54, 0.46, "Ok"), ("A", 10, 0.952, 20.0, -11.5, "Ok"),
                      ("B", 1, 0.095, 0.53, 3.47, "Ok")]
    curve = reports.report_model_curve(spark, folder)
    assert {r.engine for r in curve.collect()} == {"A", "B"}
    loaded = reports.load_run_reports(spark, folder).collect()
    assert sorted(r.connections for r in loaded) == [1, 1, 1, 10, 10]
    assert [r.ram_mb for r in loaded if r.layout == "cli"] == [None]


def _brute_force(lat, tps):
    m = max(tps)
    grid = m + np.exp(np.linspace(np.log(1e-9), np.log(1e9), 400001))
    sse = ((lat[None, :] - 1000.0 / (grid[:, None] - tps[None, :])) ** 2).sum(axis=1)
    return grid[int(np.argmin(sse))]


@pytest.mark.parametrize("lat,tps", [
    ([10.0], [50.0]),
    ([2.0, 8.5], [400.0, 1000.0]),
    ([51.73, 49.22], [16.56, 122.81]),
    ([5.0, 5.0, 40.0], [10.0, 100.0, 190.0]),
])
def test_least_squares_rate_matches_brute_force(lat, tps):
    lat_a, tps_a = np.array(lat), np.array(tps)
    mu, sse = queueing.least_squares_rate(lat_a, tps_a)
    if len(lat) == 1:
        assert mu == pytest.approx(tps[0] + 1000.0 / lat[0], rel=1e-9)
        assert sse == pytest.approx(0.0, abs=1e-12)
    coarse = _brute_force(lat_a, tps_a)
    assert mu == pytest.approx(coarse, rel=1e-3)
    # a local search around the answer finds nothing better
    around = mu * (1 + np.linspace(-1e-6, 1e-6, 201))
    around = around[around > max(tps)]
    best = ((lat_a[None, :] - 1000.0 / (around[:, None] - tps_a[None, :])) ** 2).sum(axis=1).min()
    assert sse <= best + 1e-9 * max(1.0, best)


def test_fit_job_matches_brute_force_per_session(spark):
    import os

    from pyspark.sql import functions as F

    from benchscope.plans import model
    from tests.conftest import data_root
    base = os.path.join(data_root(), "sf0.01")
    usable = (model._run_metrics(spark, base)
              .where((F.col("avg_latency_ms") > 0) & F.col("throughput_tps").isNotNull())
              .select("session_id", "engine", "avg_latency_ms", "throughput_tps").collect())
    groups = {}
    for r in usable:
        groups.setdefault((r.session_id, r.engine), []).append((r.avg_latency_ms, r.throughput_tps))
    fitted = {(r.session_id, r.engine): r for r in
              model.fit_service_rate_least_squares(spark, base).collect()}
    assert fitted.keys() == groups.keys()
    for key, pairs in groups.items():
        lat = np.array([p[0] for p in pairs])
        tps = np.array([p[1] for p in pairs])
        row = fitted[key]
        assert row.runs == len(pairs)
        coarse = _brute_force(lat, tps)
        assert row.mu_fit == pytest.approx(coarse, rel=1e-3)
        near = row.mu_fit * (1 + np.linspace(-1e-5, 1e-5, 2001))
        near = near[near > tps.max()]
        sse = ((lat[None, :] - 1000.0 / (near[:, None] - tps[None, :])) ** 2).sum(axis=1)
        assert row.sse <= sse.min() + 1e-9 * max(1.0, sse.min())


def test_missing_sheet_folder_fails_instead_of_empty(spark):
    import tempfile

    from pyspark.errors import AnalysisException
    with pytest.raises(AnalysisException):
        reports.load_run_reports(spark, tempfile.mkdtemp(prefix="no-sheets-"))
