"""M/M/1 queueing model against measured run metrics.

The service rate of an engine is estimated as 5% above its best measured
throughput; an M/M/1 server with rate ``mu`` at arrival rate ``lam`` has mean
response time ``1 / (mu - lam)`` seconds.  Everything here is closed-form
column arithmetic over one row per run, so it runs over any number of
sessions and engines.  Values are rounded with the exact ``r2``/``r3``
helpers and in the same order as the model's definition.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benchscope.functions.rounding import r2, r3
from benchscope.session import pickle_by_value

HEADROOM = 1.05
CURVE_POINTS = 50
MAX_RHO = 0.95
NOTE_OK = "Ok"


def service_rates(results: DataFrame, keys: list[str], headroom: float = HEADROOM,
                  tps: str = "throughput_tps") -> DataFrame:
    """``mu`` per ``keys`` = headroom x the best throughput, floored at 0 (not rounded)."""
    if headroom <= 1:
        raise ValueError("headroom must exceed 1")
    best = F.greatest(F.coalesce(F.max(tps), F.lit(0.0)), F.lit(0.0))
    return results.groupBy(*keys).agg((best * F.lit(float(headroom))).alias("mu"))


def mm1_curve(rates: DataFrame, keys: list[str], points: int = CURVE_POINTS,
              max_rho: float = MAX_RHO) -> DataFrame:
    """``points`` evenly spaced utilisations up to ``max_rho`` per rate with ``mu > 0``."""
    if not 0 < max_rho < 1:
        raise ValueError("max_rho must lie in (0, 1)")
    x = (F.col("point") / F.lit(float(points))) * F.lit(float(max_rho))
    lam = x * F.col("mu")
    w = (F.lit(1.0) / (F.col("mu") - lam)) * F.lit(1000.0)
    return (rates.where(F.col("mu") > 0)
            .withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(int(points)))))
            .select(*keys, F.col("point").cast("int").alias("point"),
                    r3(x).alias("rho"), r2(w).alias("model_latency_ms"),
                    r2(lam).alias("throughput_tps")))


def mm1_utilization(tps: Column, mu: Column) -> Column:
    """Estimated utilisation ``r3(lambda / mu)``."""
    return r3(tps / mu)


def mm1_latency(tps: Column, mu: Column) -> Column:
    """Predicted M/M/1 response time in ms, ``r2((1 / (mu - lambda)) * 1000)``."""
    return r2((F.lit(1.0) / (mu - tps)) * F.lit(1000.0))


def multi_server_latency(tps: Column, mu: Column, servers: Column) -> Column:
    """Unrounded M/M/c response time in ms of ``servers`` servers at rate ``mu`` each; NULL without a steady state.

    The share of blocked requests is built up server by server, so that no
    factorial or power overflows, and gives the share of requests that wait.
    """
    load = tps / mu
    blocked = F.aggregate(F.sequence(F.lit(1), servers), F.lit(1.0),
                          lambda share, n: load * share / (n + load * share))
    waiting = blocked / (F.lit(1.0) - load / servers * (F.lit(1.0) - blocked))
    return F.when(tps < servers * mu, (F.lit(1.0) / mu + waiting / (servers * mu - tps)) * F.lit(1000.0))


def attach_service_rate(results: DataFrame, rates: DataFrame, keys: list[str]) -> DataFrame:
    """Each run with its engine's ``mu`` (an equi-join on the rate keys)."""
    return results.join(rates, keys, "inner")


def model_inputs(rated: DataFrame) -> DataFrame:
    """Runs the model can judge: ``mu > 0``, latency above 0 and a known throughput.

    A run where every request failed still counted toward ``mu`` but is
    dropped here, after the rate was taken.
    """
    return rated.where((F.col("mu") > 0) & (F.col("avg_latency_ms") > 0)
                       & F.col("throughput_tps").isNotNull())


def mm1_points(results: DataFrame, rates: DataFrame, keys: list[str],
               carry: list[str]) -> DataFrame:
    """Measured against predicted latency for each usable run, with the signed residual."""
    tps, mu = F.col("throughput_tps"), F.col("mu")
    return (model_inputs(attach_service_rate(results, rates, keys))
            .select(*carry,
                    mm1_utilization(tps, mu).alias("rho"),
                    F.col("avg_latency_ms").alias("measured_latency_ms"),
                    mm1_latency(tps, mu).alias("model_latency_ms"))
            .withColumn("residual_ms", r2(F.col("measured_latency_ms") - F.col("model_latency_ms")))
            .withColumn("note", F.lit(NOTE_OK)))


def capacity_at_target(rates: DataFrame, target_ms: float = 50.0) -> DataFrame:
    """Largest arrival rate whose M/M/1 latency stays within ``target_ms``."""
    if target_ms <= 0:
        raise ValueError("target_ms must be positive")
    max_tps = F.greatest(F.col("mu") - F.lit(1000.0) / F.lit(float(target_ms)), F.lit(0.0))
    return (rates.where(F.col("mu") > 0)
            .withColumn("max_tps", max_tps)
            .withColumn("utilisation", F.col("max_tps") / F.col("mu")))


def _sse(mu: np.ndarray, lat: np.ndarray, tps: np.ndarray) -> np.ndarray:
    pred = 1000.0 / (mu[:, None] - tps[None, :])
    return ((lat[None, :] - pred) ** 2).sum(axis=1)


def least_squares_rate(lat: np.ndarray, tps: np.ndarray) -> tuple[float | None, float | None]:
    """Global minimiser of SSE(mu) over mu > max(tps), or (None, None) if none exists.

    The search runs on t = log(mu - m): a dense grid brackets the global
    minimum, then golden-section search narrows the bracket to machine
    precision.
    """
    m = float(tps.max())
    scale = max(abs(m), 1.0)
    limit = float((lat ** 2).sum())  # SSE as mu grows without bound
    t = np.linspace(np.log(scale * 1e-12), np.log(scale * 1e12), 20001)
    values = _sse(m + np.exp(t), lat, tps)
    best = int(np.nanargmin(values))
    if not values[best] < limit:
        return None, None
    lo = t[max(best - 1, 0)]
    hi = t[min(best + 1, len(t) - 1)]
    golden = (np.sqrt(5.0) - 1.0) / 2.0
    a, b = lo, hi
    c = b - golden * (b - a)
    d = a + golden * (b - a)
    fc = _sse(np.array([m + np.exp(c)]), lat, tps)[0]
    fd = _sse(np.array([m + np.exp(d)]), lat, tps)[0]
    for _ in range(200):
        if fc < fd:
            b, d, fd = d, c, fc
            c = b - golden * (b - a)
            fc = _sse(np.array([m + np.exp(c)]), lat, tps)[0]
        else:
            a, c, fc = c, d, fd
            d = a + golden * (b - a)
            fd = _sse(np.array([m + np.exp(d)]), lat, tps)[0]
        if b - a < 1e-15:
            break
    mu = m + np.exp((a + b) / 2.0)
    return float(mu), float(_sse(np.array([mu]), lat, tps)[0])


def fit_service_rate(usable: DataFrame, keys: list[str]) -> DataFrame:
    """Least-squares service rate per ``keys`` over usable runs.

    Groups are the runs of one session and engine (a handful of rows), so a
    grouped pandas function handles each without bounding anything else.
    """
    out_schema = ", ".join([f"{k} {t}" for k, t in usable.select(*keys).dtypes]
                           + ["runs bigint", "mu_fit double", "sse double"])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        lat = pdf["avg_latency_ms"].to_numpy(dtype=float)
        tps = pdf["throughput_tps"].to_numpy(dtype=float)
        mu, sse = least_squares_rate(lat, tps)
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row.update({"runs": [len(pdf)], "mu_fit": [mu], "sse": [sse]})
        return pd.DataFrame(row)

    pickle_by_value(__name__)
    return (usable.select(*keys, "avg_latency_ms", "throughput_tps")
            .groupBy(*keys).applyInPandas(fit, out_schema))
