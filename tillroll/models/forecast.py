"""Forecast each brand's receipt count for the latest month.

A single brand's monthly count is mostly noise, while its market share changes slowly. The forecast
is therefore the brand's exponentially smoothed share times the expected market total. The decay
factor is selected by backtesting on the previous month.
"""

from collections.abc import Mapping
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, when

from tillroll.functions.scalars import sum_or_zero
from tillroll.models import evaluation
from tillroll.reports.brands import aggregate_brand_totals
from tillroll.reports.purchases import (
    build_brand_purchases,
    months_since_scan,
    resolve_reporting_date,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Tables

# Candidate decay factors: the weight of a month relative to the following month.
DECAYS = (0.5, 0.7, 0.85, 0.95)
GROWTH_MONTHS = 6


def forecast_brand_receipts(
    tables: Tables, folder: str, growth_months: int = GROWTH_MONTHS
) -> DataFrame:
    """Return ``(name, previous_count, actual_count, forecast)`` and save metrics to ``folder``.

    Market shares use the full history. The market trend uses the latest ``growth_months`` months.
    """
    age = months_since_scan(resolve_reporting_date(tables.receipts))
    purchases = build_brand_purchases(tables, age.alias("age"))
    counts = materialize(
        aggregate_brand_totals(purchases, "age")
        .select("name", "age", "receipt_count")
        .dropna()
    )
    # Collects one total per calendar month, keyed by age in months; 0 is the month to forecast.
    market_totals = dict(counts.groupBy("age").agg(F.sum("receipt_count")).collect())
    decay = _best_decay(counts, market_totals, growth_months)
    forecasts = (
        counts.groupBy("name")
        .agg(
            _count_at_age(1).alias("previous_count"),
            _count_at_age(0).alias("actual_count"),
            _forecast(market_totals, 0, decay, growth_months).alias("forecast"),
            F.max("age").alias("oldest"),
        )
        .filter(col("oldest") > 0)
        .drop("oldest")
    )
    error, naive_error = forecasts.agg(
        _total_absolute_error("forecast"), _total_absolute_error("previous_count")
    ).first()
    metrics = {
        "decay": decay,
        "absolute_error": error,
        "previous_month_error": naive_error,
    }
    evaluation.record_metrics(counts.sparkSession, folder, metrics)
    return forecasts


def _best_decay(
    counts: DataFrame, market_totals: Mapping[int, int], growth_months: int
) -> float:
    forecasts = [_forecast(market_totals, 1, decay, growth_months) for decay in DECAYS]
    absolute_errors = array(
        *(F.abs(forecast - _count_at_age(1)) for forecast in forecasts)
    )
    brand_errors = counts.groupBy("name").agg(absolute_errors.alias("misses"))
    total_errors = brand_errors.agg(
        *(sum_or_zero(get("misses", i)) for i in range(len(DECAYS)))
    ).first()
    return min(zip(total_errors, DECAYS))[1]


def _forecast(
    market_totals: Mapping[int, int], target_age: int, decay: float, growth_months: int
) -> Column:
    """Build an aggregate that forecasts a brand's count at ``target_age`` from earlier months only."""
    history = {age: total for age, total in market_totals.items() if age > target_age}
    if not history:
        return lit(0.0)
    min_age = min(history)
    weight = when(col("age") >= min_age, F.pow(decay, col("age") - min_age))
    weighted_total = sum(
        total * decay ** (age - min_age) for age, total in sorted(history.items())
    )
    share = sum_or_zero(weight * col("receipt_count")) / weighted_total
    return share * _forecast_next_total(history, growth_months)


def _forecast_next_total(history: Mapping[int, int], growth_months: int) -> float:
    """Scale the latest total by the median of recent monthly growth factors and 1.0 (no growth)."""
    min_age = min(history)
    ages = range(min_age, min_age + growth_months)
    growth_factors = [
        history[age] / history[age + 1]
        for age in ages
        if {age, age + 1} <= history.keys()
    ]
    return history[min_age] * median([1.0, *growth_factors])


def _count_at_age(age: int) -> Column:
    return sum_or_zero(when(col("age") == age, col("receipt_count")))


def _total_absolute_error(column: str) -> Column:
    return F.sum(F.abs(col(column) - col("actual_count")))
