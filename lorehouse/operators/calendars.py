"""Gapless number series and date spines."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.functions.values import to_utc_ntz, timestamp_ntz_literal

_FIXED_STEPS = {
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(weeks=1),
}

# Minimum duration of each step.
_STEPS = _FIXED_STEPS | {
    "month": timedelta(days=28),
    "quarter": timedelta(days=89),
    "year": timedelta(days=365),
}

_MICROSECOND = timedelta(microseconds=1)
_EPOCH = datetime(1970, 1, 1)


def number_series(
    spark: SparkSession, count: int, name: str = "generated_number"
) -> DataFrame:
    """Generate the integers from 1 to `count`, inclusive."""
    if count < 1:
        raise ValueError("a series needs a positive length")
    return spark.range(1, count + 1).toDF(name)


@dataclass(frozen=True)
class Calendar:
    """A date spine with one period per `step` from `start` (inclusive) to `end` (exclusive), both naive UTC."""

    start: datetime
    end: datetime
    step: str = "day"

    def __post_init__(self) -> None:
        if self.step not in _STEPS:
            raise ValueError(f"step must be one of {list(_STEPS)}, not {self.step!r}")
        if self.end <= self.start:
            raise ValueError("a calendar must end after it starts")

    def periods(self, spark: SparkSession) -> DataFrame:
        """Return one row per period, with a 1-based `period_number` and its `period_start`."""
        return self._with_start(
            number_series(spark, self._most_periods(), "period_number")
        )

    def period_of(self, timestamp: Column | str) -> Column:
        """Return the number of the period containing `timestamp`, or null if it is outside the calendar."""
        micros = F.unix_micros(timestamp)
        start_micros, end_micros = (
            (bound - _EPOCH) // _MICROSECOND for bound in (self.start, self.end)
        )
        if self.step in _FIXED_STEPS:
            period = (
                F.call_function(
                    "div",
                    micros - start_micros,
                    F.lit(_FIXED_STEPS[self.step] // _MICROSECOND),
                )
                + 1
            )
        else:
            utc_timestamp = to_utc_ntz(timestamp)
            period = (
                F.timestamp_diff(
                    self.step, timestamp_ntz_literal(self.start), utc_timestamp
                )
                + 1
            )
            # If the calendar starts on the 31st, a period can begin on the 28th, before a full month has elapsed.
            period += (self._start_of(period + 1) <= utc_timestamp).cast("int")
        return F.when((micros >= start_micros) & (micros < end_micros), period)

    def fill(self, counts: DataFrame, by: Sequence[str]) -> DataFrame:
        """Zero-fill missing periods so that each group in `counts` has a row for every `period_number`."""
        measures = [
            name for name in counts.columns if name not in (*by, "period_number")
        ]
        period_numbers = F.explode(
            F.sequence(F.lit(1).cast("bigint"), F.lit(self._most_periods()))
        )
        spine = (
            counts.select(*by).distinct().withColumn("period_number", period_numbers)
        )
        filled = (
            counts.unionByName(spine, allowMissingColumns=True)
            .groupBy(*by, "period_number")
            .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures])
        )
        return self._with_start(filled)

    def _most_periods(self) -> int:
        return math.ceil((self.end - self.start) / _STEPS[self.step])

    def _start_of(self, period_number: Column) -> Column:
        return F.timestamp_add(
            self.step, period_number - 1, timestamp_ntz_literal(self.start)
        )

    def _with_start(self, df: DataFrame) -> DataFrame:
        with_start = df.withColumn(
            "period_start", self._start_of(F.col("period_number"))
        )
        return with_start.filter(
            F.col("period_start") < timestamp_ntz_literal(self.end)
        )
