"""Replayed forecasts: each learned from earlier days alone, by the least-squares fit that a direct computation gives."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from caseledger.models.backtest import PRIOR_WEIGHT, backtest_forecasts

START = dt.date(2020, 3, 2)
SERIES = "location string, iso_code string, date string, total_cases double"


def _rows():
    """Made-up totals of three countries: a wave with gaps, steady growth and a short flat one; and an aggregate."""
    totals = {"wave": np.cumsum(200 * np.exp(-((np.arange(90) - 40) / 12) ** 2)).round(),
              "steady": np.cumsum(np.arange(90) % 9 * 3.0), None: np.full(60, 5.0)}
    return [(name, "X", START + dt.timedelta(day), float(total)) for name, series in totals.items()
            for day, total in enumerate(series) if name != "wave" or day % 6 != 3] + [
                ("world", iso, START + dt.timedelta(day), 9.0) for day, iso in enumerate(["OWID_WRL"] + [None] * 30)]


def _frame(spark, rows):
    return spark.createDataFrame([(name, iso, str(day), total) for name, iso, day, total in rows], SERIES)


def _directly(rows, cutoff):
    """The forecasts of one cutoff from a plain least-squares fit of each day ahead."""
    known = {}
    for name, iso, day, total in rows:
        if name != "world" and day <= cutoff:
            known.setdefault(name, {})[(day - START).days] = total
    until = (cutoff - START).days
    features, cases = {}, {}
    for name, totals in known.items():
        filled = [totals[0]]
        for day in range(1, max(totals) + 1):
            filled.append(totals.get(day, filled[-1]))
        if name is not None:  # the others report again after the cutoff
            filled += [filled[-1]] * (until + 1 - len(filled))
        new = np.maximum(np.diff(filled, prepend=filled[0]), 0)
        cases[name] = new

        def mean(day, days, lag=0):
            part = new[max(day - lag - days + 1, 0):max(day - lag + 1, 0)]
            return part.mean() if len(part) else None

        for day in range(len(new)):
            recent, before = mean(day, 7), mean(day, 7, 7)
            lag14 = mean(day, 7, 14)
            before = recent if before is None else before
            features[name, day] = ([new[day], recent, before, before if lag14 is None else lag14, mean(day, 28)],
                                   1 / (1 + mean(day, 28)))
    forecast = dict.fromkeys([name for name in known if (name, until) in features], 0.0)
    for ahead in range(1, 8):
        squares, products = PRIOR_WEIGHT * np.eye(5), PRIOR_WEIGHT * np.array([0, 1.0, 0, 0, 0])
        for (name, day), (x, weight) in features.items():
            if day + ahead < len(cases[name]):
                squares = squares + weight * np.outer(x, x)
                products = products + weight * np.array(x) * cases[name][day + ahead]
        model = np.linalg.solve(squares, products)
        for name in forecast:
            forecast[name] += max(0.0, model @ np.array(features[name, until][0]))
    return forecast


def test_forecasts_equal_a_direct_fit(spark):
    rows = _rows()
    found = backtest_forecasts(_frame(spark, rows)).collect()
    assert {row.location for row in found} == {"wave", "steady", None}
    assert len({(row.location, row.cutoff) for row in found}) == len(found)
    assert all(row.cutoff.weekday() == 6 and np.isfinite(row.forecast) for row in found)
    for cutoff in (dt.date(2020, 4, 12), dt.date(2020, 5, 10)):
        direct = _directly(rows, cutoff)
        for row in found:
            if row.cutoff == cutoff:
                assert row.forecast == pytest.approx(direct[row.location], rel=1e-4, abs=1e-3)


def test_later_totals_dont_change_earlier_forecasts(spark):
    rows, change = _rows(), dt.date(2020, 5, 3)
    changed = [(name, iso, day, total if day <= change else total * 3 + 1) for name, iso, day, total in rows
               if day <= change or day.day % 4]
    one, other = [{(row.location, row.cutoff): row.forecast for row in backtest_forecasts(_frame(spark, given)).collect()
                   if row.cutoff <= change} for given in (rows, changed)]
    assert one and one == other
