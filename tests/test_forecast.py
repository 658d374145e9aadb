"""Forecasts of daily sales against series whose next day is known. All sales are made up for these tests."""

import datetime as dt

import numpy as np

from streamwright.operators.forecast import forecast_daily, forecast_next

LAST = dt.date(2026, 3, 8)


def test_patterns_lines_and_their_sum_go_on():
    day = np.arange(29)
    weekly = np.array([5, 9, 2, 30, 7, 7, 50])[day % 7]
    series = np.array([weekly, 3 * day + 4, 200 - 5 * day, weekly + 3 * day, np.full(29, 6)], dtype=float)
    for days in (28, 21):
        assert np.allclose(forecast_next(series[:, 28 - days:28]), series[:, 28])
    assert forecast_next(np.array([[30.0, 20.0, 10.0, 0.0]])) == 0  # a fall never goes below 0


def test_scatter_around_a_level_is_forecast_better_than_by_the_last_day():
    for seed in range(20):
        rng = np.random.default_rng(seed)
        sales = rng.poisson(rng.integers(1, 60, size=(100, 1)), size=(100, 29)).astype(float)
        assert abs(forecast_next(sales[:, :28]) - sales[:, 28]).sum() < abs(sales[:, 27] - sales[:, 28]).sum()


def test_every_item_gets_a_row(spark):
    def back(days):
        return LAST - dt.timedelta(days=days)

    rows = [("steady", back(i), 4) for i in range(40)] + [("new", back(i), 6) for i in range(8)] + [("gone", back(35), 9), ("unknown", LAST, None)]
    rows += [("twice", LAST, 2), ("twice", LAST, 3)]
    found = {r.item: r for r in forecast_daily(spark.createDataFrame(rows, "item string, at date, n long"), "item", "at", "n").collect()}
    assert {r.day for r in found.values()} == {LAST + dt.timedelta(days=1)}
    assert {k: r.sold_last_day for k, r in found.items()} == {"steady": 4, "new": 6, "gone": 0, "unknown": 0, "twice": 5}
    assert abs(found["steady"].forecast - 4) < 1e-6 and abs(found["new"].forecast - 6) < 1e-6
    assert found["gone"].forecast == found["unknown"].forecast == 0
    assert forecast_daily(spark.createDataFrame([], "item string, at date, n long"), "item", "at", "n").count() == 0
