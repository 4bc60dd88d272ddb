"""Calendar parts of a wall-clock timestamp and rule-based calendar flag corrections."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Month, hour, weekday, day, ISO week, date text and year of a timestamp.

    ``dow`` counts Monday as 1 through Sunday as 7; ``woy`` is the ISO-8601 week number
    (2011-01-01 falls in week 52) while ``year`` stays the calendar year. No time zone is
    applied to ``timestamp_ntz`` input.
    """
    return {
        "month": F.month(ts),
        "hour": F.hour(ts),
        "dow": F.weekday(ts) + 1,
        "day": F.dayofmonth(ts),
        "woy": F.weekofyear(ts),
        "date": F.date_format(ts, "yyyy-MM-dd"),
        "year": F.year(ts),
    }


@dataclass(frozen=True)
class OverrideRule:
    """Sets a flag to ``value`` on fixed dates and on month-days recurring every year."""

    value: int
    dates: tuple[str, ...] = ()
    month_days: tuple[tuple[int, int], ...] = ()

    def matches(self, day: Column) -> Column:
        conditions = []
        if self.dates:
            conditions.append(day.isin([dt.date.fromisoformat(d) for d in self.dates]))
        for month, day_of_month in self.month_days:
            conditions.append((F.month(day) == month) & (F.dayofmonth(day) == day_of_month))
        result = conditions[0]
        for condition in conditions[1:]:
            result = result | condition
        return result


# Working-day corrections, tried in order: Emancipation Day observed and the day after
# Thanksgiving, then Christmas Eve and New Year's Eve of every year.
WORKINGDAY_RULES = (
    OverrideRule(1, dates=("2011-04-15", "2012-04-16")),
    OverrideRule(0, dates=("2011-11-25", "2012-11-23")),
    OverrideRule(0, month_days=((12, 24), (12, 31))),
)

# Holiday corrections, tried in order: the same fixed dates, three 2012 storm closures,
# then 24, 26 and 31 December of every year.
HOLIDAY_RULES = (
    OverrideRule(0, dates=("2011-04-15", "2012-04-16")),
    OverrideRule(1, dates=("2011-11-25", "2012-11-23")),
    OverrideRule(1, dates=("2012-05-21", "2012-06-01", "2012-10-30")),
    OverrideRule(1, month_days=((12, 24), (12, 26), (12, 31))),
)


def override_flag(flag: Column, ts: Column, rules: tuple[OverrideRule, ...]) -> Column:
    """The flag corrected by ``rules``; the first matching rule wins, a NULL flag stays NULL."""
    day = F.to_date(ts)
    result = F.when(flag.isNull(), F.lit(None).cast("int"))
    for rule in rules:
        result = result.when(rule.matches(day), F.lit(rule.value))
    return result.otherwise(flag)


def override_dates_filter(ts: Column, *rule_lists: tuple[OverrideRule, ...]) -> Column:
    """True on any date that one of the rules names."""
    day = F.to_date(ts)
    matches = [rule.matches(day) for rules in rule_lists for rule in rules]
    result = matches[0]
    for m in matches[1:]:
        result = result | m
    return result


def peak_flag(hour: Column, workingday: Column) -> Column:
    """1 in commuter peaks (8, 12, 17, 18 h) of working days and from 10 to 19 h on other
    days, else 0; NULL when an input is NULL."""
    return (
        F.when(hour.isNull() | workingday.isNull(), F.lit(None).cast("int"))
        .when(workingday == 1, hour.isin(8, 12, 17, 18).cast("int"))
        .when(workingday == 0, hour.between(10, 19).cast("int"))
        .otherwise(0)
    )
