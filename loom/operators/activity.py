"""Activity of the follower graph over sliding ranges of days, from mergeable daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.functions.timing import MICROS_PER_SECOND, micros_between, utc_day

_LOG_REGISTERS = 14     # distinct counts: a standard error of about 0.8 %
_QUANTILE_SIZE = 1000   # delays: a rank error of about 0.3 %


def daily_summaries(follows: DataFrame) -> DataFrame:
    """``day, followers, followed, delays``: one row of sketches for each UTC day of ``followed_at``.

    The first two count distinct accounts, the last holds the distribution of the
    seconds from event to arrival. Rows without a follower or an event time are left out.
    """
    delay = micros_between(F.col("followed_at"), F.col("loaded_at")) / F.lit(float(MICROS_PER_SECOND))
    return (follows.where("follower_id is not null and followed_at is not null")
            .groupBy(utc_day(F.col("followed_at")).alias("day"))
            .agg(F.hll_sketch_agg("follower_id", _LOG_REGISTERS).alias("followers"),
                 F.hll_sketch_agg("user_id", _LOG_REGISTERS).alias("followed"),
                 F.kll_sketch_agg_double(delay, _QUANTILE_SIZE).alias("delays")))


def activity_over_days(summaries: DataFrame, days: int = 28) -> DataFrame:
    """``day, n_followers, n_followed, delay_p95`` for each day from the first to the last of
    ``daily_summaries``: estimates over that day and the ``days - 1`` before it."""
    first, last = summaries.agg(F.min("day"), F.max("day")).first()
    calendar = summaries.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"))
    until = F.least(F.date_add("day", days - 1), F.lit(last).cast("date"))
    merged = (summaries.withColumn("day", F.explode(F.sequence("day", until))).groupBy("day")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("followers")).alias("n_followers"),
                   F.hll_sketch_estimate(F.hll_union_agg("followed")).alias("n_followed"),
                   F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("delays", _QUANTILE_SIZE), F.lit(0.95))
                   .alias("delay_p95")))
    none = F.lit(0).cast("long")
    return calendar.join(merged, "day", "left").select(
        "day", F.coalesce("n_followers", none).alias("n_followers"), F.coalesce("n_followed", none).alias("n_followed"),
        "delay_p95")
