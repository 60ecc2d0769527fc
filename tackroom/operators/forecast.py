"""Demand forecast per product for the next 28 days.

The daily rate blends three horizons of the product's own history: the last 7
days (weight 0.5), the last 28 days (0.3) and the whole order history (0.2, over
the calendar length). Recent weeks dominate, while the lifetime rate keeps a
product with a quiet month from forecasting zero. The forecast also projects
stock: units left after the horizon and days until the current stock runs out.
Everything is per-sku column arithmetic on the velocity mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tackroom.config import DEFAULT_SETTINGS, Settings

# Weights of the 7-day, 28-day and lifetime daily rates.
WEIGHTS = (0.5, 0.3, 0.2)
HORIZON_DAYS = 28


def sku_demand_forecast(velocity: DataFrame, calendar: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per product: blended daily rate, forecast units for the horizon, projected stock and
    days until stockout (NULL without stock or without demand)."""
    days = calendar.agg(F.greatest(F.count(F.lit(1)), F.lit(1)).alias("_days"))
    w7, w28, wlife = WEIGHTS
    rate = (
        F.lit(w7) * F.col("units_7d") / F.lit(settings.short_window_days)
        + F.lit(w28) * F.col("units_28d") / F.lit(settings.long_window_days)
        + F.lit(wlife) * F.col("units_lifetime") / F.col("_days")
    )
    base = velocity.crossJoin(F.broadcast(days)).withColumn("daily_rate", rate.cast("double"))
    forecast = F.col("daily_rate") * HORIZON_DAYS
    return base.select(
        "sku",
        "category",
        "units_7d",
        "units_28d",
        "units_lifetime",
        F.round("daily_rate", 4).alias("daily_rate"),
        F.round(forecast, 1).alias("forecast_units_28d"),
        "on_hand_units",
        F.round(F.col("on_hand_units") - forecast, 1).alias("projected_on_hand_28d"),
        F.when(F.col("daily_rate") > 0, F.round(F.col("on_hand_units") / F.col("daily_rate"), 1)).alias(
            "days_until_stockout"
        ),
    )
