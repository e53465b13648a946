"""Forecasts of daily usage per service point and channel.

Usage differs widely between service points, but many have few days of
history, and some have none.  A forecast therefore lies between the median day of
the service point and that of its whole channel.  How many days of history it
takes to trust a service point's own median is learned for each channel: the
last days of the training period are forecast from the days before them, and
the weight with the smallest median error is kept.

Medians are not moved by single spikes, and the errors are judged by their median as well.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.plans.layers import Layers
from voltlake.plans.patterns import daily_usage
from voltlake.session import materialize

FIRST_FORECAST_DAY = dt.datetime(2025, 3, 1)
TRIAL_DAYS = 14  # at the end of the training period, to choose the weights
PRIOR_DAYS = (0, 2, 8, 32, 128)  # days of own history that weigh as much as the channel
_ACCURACY = 10_000  # of channel medians: a rank error of one in so many rows


class UsageModel(NamedTuple):
    """What training learned.

    ``series`` has the median and the number of days of every service point
    and channel, ``channels`` the median of every channel and its ``prior``
    (null: own history does not help), ``usual`` the median of all days.
    """

    series: DataFrame
    channels: DataFrame
    usual: float


def _keyed(days: DataFrame) -> DataFrame:
    """Days with their channel and series as keys that are never null, so that a missing channel joins like any other."""
    return days.withColumn("channel_key", F.struct("utility_id", "channel")).withColumn("series_key", F.struct("utility_id", "channel", "service_point_id"))


def _blend(prior: Column | int) -> Column:
    """Forecast for a series with ``own_days`` days of history, possibly none, and the median ``own``."""
    share = F.try_divide(F.col("own_days"), F.col("own_days") + prior)
    return F.coalesce(share * F.col("own") + (1 - share) * F.col("common"), F.col("common"))


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, _ACCURACY)


def train(days: DataFrame, until: dt.datetime = FIRST_FORECAST_DAY, trial_days: int = TRIAL_DAYS) -> UsageModel:
    """Learn from the rows of ``days`` before ``until``; later rows are not read.

    ``days`` has ``utility_id``, ``service_point_id``, ``channel``, ``bucket_start`` and a finite ``total_usage``.
    """
    past = _keyed(days.where(F.col("bucket_start") < F.lit(until)))
    trial = F.lit(until - dt.timedelta(days=trial_days))
    total, early = F.col("total_usage"), F.col("bucket_start") < trial
    # a series has one row a day, so its exact median needs little memory
    series = materialize(past.groupBy("series_key", "channel_key").agg(
        F.median(total).alias("own"), F.count("*").alias("own_days"),
        F.median(F.when(early, total)).alias("early"), F.count_if(early).alias("early_days")))
    channels = materialize(past.groupBy("channel_key").agg(_median(total).alias("common"), _median(F.when(early, total)).alias("early_common")))

    tested = past.where(~early).join(series.selectExpr("series_key", "early own", "early_days own_days"), "series_key") \
        .join(channels.selectExpr("channel_key", "early_common common"), "channel_key").where("common is not null")
    errors = tested.groupBy("channel_key").agg(
        _median(F.abs(F.col("common") - total)).alias("error"),
        *[_median(F.abs(_blend(prior) - total)).alias(f"error_{prior}") for prior in PRIOR_DAYS])
    best = F.least(*[f"error_{prior}" for prior in PRIOR_DAYS])
    # of equal errors, the larger prior is the more careful choice
    prior = F.coalesce(*[F.when((F.col(f"error_{p}") == best) & (best < F.col("error")), p) for p in reversed(PRIOR_DAYS)])
    channels = channels.select("channel_key", "common").join(errors.select("channel_key", prior.alias("prior")), "channel_key", "left")
    usual = past.agg(_median(total)).first()[0]
    return UsageModel(series.select("series_key", "own", "own_days"), materialize(channels), 0.0 if usual is None else usual)


def forecast(model: UsageModel, days: DataFrame) -> DataFrame:
    """Add ``forecast_usage`` to ``days``, of which only the keys are read; it is never missing.

    A service point without history gets its channel's median, and a channel
    without history that of all days.
    """
    known = _keyed(days).join(model.series, "series_key", "left").join(model.channels, "channel_key", "left")
    usage = F.coalesce(F.when(F.col("prior").isNotNull(), _blend(F.col("prior"))), F.col("common"), F.lit(model.usual))
    return known.select(*days.columns, usage.alias("forecast_usage"))


def usage_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast every day from March 2025 on from the days before, beside the actual usage."""
    keys = ("utility_id", "service_point_id", "channel", "bucket_start")
    days = materialize(daily_usage(Layers(spark, root)).select(*keys, "total_usage"))
    later = days.where(F.col("bucket_start") >= F.lit(FIRST_FORECAST_DAY))
    return forecast(train(days), later).select(*keys, F.col("total_usage").alias("actual_usage"), "forecast_usage")
