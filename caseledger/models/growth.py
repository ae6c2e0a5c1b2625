"""Logistic growth curves fitted per location by damped Gauss-Newton least squares."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from caseledger.operators.series import countries, day_totals

FIT_SCHEMA = ("location string, n_days int, capacity double, growth_rate double, midpoint date, "
              "rmse double, iterations int, status string")


def fit_logistic(days: np.ndarray, totals: np.ndarray, max_iter: int = 200, tol: float = 1e-9):
    """Fit ``K / (1 + exp(-r (t - t0)))`` to totals; returns (K, r, t0, rmse, iterations, converged).

    Levenberg-Marquardt iterations on data scaled by its maximum, which keeps the
    normal equations well conditioned whatever the size of the counts.
    """
    scale = max(float(totals.max()), 1.0)
    y = totals / scale
    t = days.astype("float64")
    half = t[np.argmin(np.abs(y - y.max() / 2))] if len(t) else 0.0
    params = np.array([max(y.max() * 1.2, 1e-6), 0.05, half])
    damping = 1e-3

    def residuals(p):
        k, r, t0 = p
        return k / (1.0 + np.exp(-np.clip(r * (t - t0), -60, 60))) - y

    cost = float(np.sum(residuals(params) ** 2))
    converged = False
    iterations = 0
    for iterations in range(1, max_iter + 1):
        k, r, t0 = params
        e = np.exp(-np.clip(r * (t - t0), -60, 60))
        f = 1.0 / (1.0 + e)
        jac = np.column_stack([f, k * (t - t0) * e * f * f, -k * r * e * f * f])
        res = residuals(params)
        jtj = jac.T @ jac
        step = np.linalg.lstsq(jtj + damping * np.diag(np.diag(jtj) + 1e-12), -jac.T @ res, rcond=None)[0]
        candidate = params + step
        new_cost = float(np.sum(residuals(candidate) ** 2))
        if new_cost < cost:
            improvement = cost - new_cost
            params, cost = candidate, new_cost
            damping = max(damping / 3.0, 1e-12)
            if improvement < tol * max(cost, 1e-12):
                converged = True
                break
        else:
            damping *= 4.0
            if damping > 1e12:
                converged = True
                break
    rmse = float(np.sqrt(cost / max(len(t), 1))) * scale
    return params[0] * scale, params[1], params[2], rmse, iterations, converged


def fit_growth_curves(series: DataFrame, min_days: int = 14) -> DataFrame:
    """One row per country with a logistic fit of its daily totals (grouped, Arrow-batched).

    ``status`` is ``converged``, ``stopped`` at the most iterations, or ``short``: fewer
    than ``min_days`` days, too few to fit, so the parameters are NULL.
    """

    def per_location(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        if len(pdf) < min_days:
            return pd.DataFrame([{"location": pdf["location"].iloc[0], "n_days": len(pdf), "midpoint": None,
                                  "status": "short"}], columns=FIT_SCHEMA_COLUMNS)
        day0 = pdf["day"].iloc[0]
        t = np.array([(d - day0).days for d in pdf["day"]], dtype="float64")
        k, r, t0, rmse, iters, ok = fit_logistic(t, pdf["total_cases"].to_numpy(dtype="float64"))
        midpoint = day0 + pd.Timedelta(days=float(np.clip(t0, -36500, 36500)))
        return pd.DataFrame([{
            "location": pdf["location"].iloc[0], "n_days": len(pdf), "capacity": float(k),
            "growth_rate": float(r), "midpoint": pd.Timestamp(midpoint).date(), "rmse": rmse,
            "iterations": int(iters), "status": "converged" if ok else "stopped"}])

    return day_totals(countries(series)).groupBy("location").applyInPandas(per_location, FIT_SCHEMA)


FIT_SCHEMA_COLUMNS = [part.split()[0] for part in FIT_SCHEMA.split(", ")]
