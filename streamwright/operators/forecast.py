"""Next-day forecasts of many daily series at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Days that a forecast looks back: four whole weeks.
DAYS = 28


def _designs(days: int) -> list[np.ndarray]:
    """What a series of ``days`` may follow: a level, a line, a weekly pattern, or pattern and line; the last row is the next day.

    A pattern needs every weekday twice, and a line three days.
    """
    day = np.arange(days + 1.0)
    level, line, week = np.ones((days + 1, 1)), day[:, None] / DAYS, (day[:, None] % 7 == np.arange(7)).astype(float)
    return [level] + [np.hstack([level, line])] * (days > 2) + [week, np.hstack([week, line])] * (days > 14)


def forecast_next(sales: np.ndarray) -> np.ndarray:
    """The expected next value of each row of ``sales``, never below 0.

    Each row gets the least-squares fit that explains it best for its number of parameters (Bayesian information criterion), so
    chance ups and downs around a level are not taken for a pattern.
    """
    days = sales.shape[1]
    exact = 1e-9 * (1 + (sales ** 2).sum(1))  # below this a fit counts as perfect
    scores, nexts = [], []
    for design in _designs(days):
        fit = sales @ np.linalg.pinv(design[:-1]).T
        left = ((sales - fit @ design[:-1].T) ** 2).sum(1)
        scores.append(days * np.log(np.maximum(left, exact) / days) + design.shape[1] * np.log(days))
        nexts.append(fit @ design[-1])
    return np.maximum(np.choose(np.argmin(scores, axis=0), nexts), 0.0)


@F.pandas_udf(DoubleType())
def _forecast(sales: pd.Series) -> pd.Series:
    out = pd.Series(0.0, index=sales.index)
    for _, same in sales.groupby(sales.str.len()):  # at most DAYS different lengths
        out[same.index] = forecast_next(np.stack(same.to_numpy()).astype(float))
    return out


def forecast_daily(sold: DataFrame, key: str, day: str, amount: str) -> DataFrame:
    """For each ``key``: ``day`` after the latest of all rows, ``sold_last_day`` before it, and the ``forecast``.

    Days without rows and null amounts count as 0. A key is judged by its last 28 days, or since its first row if that is later, but by a week at
    least where the rows of all keys go back that far. Amounts are summed by day before they move; a key then takes one array of 28 numbers.
    """
    first, last = sold.agg(F.min(day), F.max(day)).first()
    if last is None:
        return sold.sparkSession.createDataFrame([], f"{key} {sold.schema[key].dataType.simpleString()}, day date, sold_last_day long, forecast double")
    age = F.datediff(F.lit(last), F.col(day))
    span = min(DAYS, (last - first).days + 1)
    sums = [F.coalesce(F.sum(F.when(F.col("_age") == back, F.col("_n"))), F.lit(0)).cast("long") for back in range(span - 1, -1, -1)]
    daily = sold.groupBy(key, age.alias("_age")).agg(F.coalesce(F.sum(amount), F.lit(0)).alias("_n"))
    series = daily.groupBy(key).agg(F.array(*sums).alias("_sales"), F.least(F.lit(span), F.greatest(F.lit(min(7, span)), F.max("_age") + 1)).alias("_days"))
    return series.select(key, F.date_add(F.lit(last), 1).alias("day"), F.element_at("_sales", -1).alias("sold_last_day"),
                         _forecast(F.slice("_sales", F.lit(span + 1) - F.col("_days"), F.col("_days"))).alias("forecast"))
