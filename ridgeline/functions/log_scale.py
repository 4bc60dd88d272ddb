"""Log-scale targets and the integer steps that turn model outputs into counts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_target(count: Column) -> Column:
    """ln(1 + count): the scale the demand models learn on."""
    return F.log1p(count)


def count_from_log(prediction: Column) -> Column:
    """e^p - 1 truncated toward zero to an integer; predictions below zero give 0."""
    return F.expm1(prediction).cast("int")


def sum_components(first: Column, second: Column) -> Column:
    """Each component truncated toward zero to an integer, then added."""
    return first.cast("int") + second.cast("int")


def weighted_blend(first: Column, second: Column, first_weight: str = "0.2") -> Column:
    """floor(w * first + (1 - w) * second + 0.5) as an integer: rounding half up.

    The arithmetic is decimal, so the weights and the half are exact and a value that
    lies exactly on a half rounds up whatever the weights.
    """
    w = Decimal(first_weight)
    dec = "decimal(20,6)"
    total = (
        first.cast(dec) * F.lit(w)
        + second.cast(dec) * F.lit(Decimal(1) - w)
        + F.lit(Decimal("0.5"))
    )
    return F.floor(total).cast("int")
