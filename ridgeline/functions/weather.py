"""Weather flags of an hour: ideal riding weather and sticky commuting weather."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Ideal weather: warmer than this (degrees C, strict) ...
IDEAL_MIN_TEMP = 27.0
#: ... and calmer than this (km/h, strict).
IDEAL_MAX_WIND = 30.0
#: Sticky weather on a working day: relative humidity at least this.
STICKY_MIN_HUMIDITY = 60


def ideal_flag(temp: Column, windspeed: Column) -> Column:
    """1 when ``temp > 27`` and ``windspeed < 30``, else 0; NULL when an input is NULL.

    Spark orders NaN above every number, so NaN is tested first and gives 0: a NaN
    compares as neither greater nor smaller.
    """
    return (
        F.when(temp.isNull() | windspeed.isNull(), F.lit(None).cast("int"))
        .when(F.isnan(temp) | F.isnan(windspeed), F.lit(0))
        .otherwise(((temp > IDEAL_MIN_TEMP) & (windspeed < IDEAL_MAX_WIND)).cast("int"))
    )


def sticky_flag(humidity: Column, workingday: Column) -> Column:
    """1 on a working day with humidity of at least 60, else 0; NULL when an input is NULL."""
    return F.when(humidity.isNull() | workingday.isNull(), F.lit(None).cast("int")).otherwise(
        ((workingday == 1) & (humidity >= STICKY_MIN_HUMIDITY)).cast("int")
    )
