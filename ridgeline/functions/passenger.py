"""Rule-based passenger features: title, age band, family size, class-sex cross, cabin flag."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Honorific tokens and the title each maps to; any other token falls back on sex.
TITLE_MAP = {
    "Mrs": "Mrs",
    "Lady": "Mrs",
    "Mme": "Mrs",
    "Ms": "Ms",
    "Miss": "Miss",
    "Mlle": "Miss",
    "Master": "Master",
    "Rev": "Rev",
    "Don": "Mr",
    "Sir": "Sir",
    "Dr": "Dr",
    "Col": "Col",
    "Capt": "Col",
    "Major": "Col",
}

#: The honorific follows the last comma that has a period somewhere after it and runs to
#: the first period after that comma: the leading ``.*`` is greedy, the group lazy.
TITLE_PATTERN = r".*,(.*?)\."

# Age bands by whole years (the age truncated toward zero): up to 12, 30 and 60, then older.
AGE_BANDS = (("child", 12), ("adult", 30), ("senior", 60))
OLDEST_BAND = "aged"


def title(name: Column, sex: Column) -> Column:
    """Honorific title parsed from ``Surname, Title. Given names``, mapped to nine titles.

    Matching is exact and case-sensitive. An unmapped token (``Mr`` included) or a name
    without one gives ``Mr`` when sex is exactly ``male``, else ``Mrs``. A NULL name gives NULL.
    """
    token = F.trim(F.regexp_extract(name, TITLE_PATTERN, 1))
    mapping = F.create_map(*[F.lit(v) for v in chain.from_iterable(TITLE_MAP.items())])
    fallback = F.when(sex == "male", F.lit("Mr")).otherwise(F.lit("Mrs"))
    return F.when(name.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_element_at(mapping, token), fallback)
    )


def age_band(age: Column) -> Column:
    """child, adult, senior or aged from the age truncated toward zero; NULL or NaN age
    gives NULL.

    ``trunc(age) <= n`` is written as ``age < n + 1``, which is the same for whole ``n``
    and needs no cast that could fail.
    """
    result = F.when(age.isNull() | F.isnan(age), F.lit(None).cast("string"))
    for band, upper in AGE_BANDS:
        result = result.when(age < upper + 1, F.lit(band))
    return result.otherwise(F.lit(OLDEST_BAND))


def family_size(sibsp: Column, parch: Column) -> Column:
    """Siblings, spouses, parents and children aboard; the passenger is not counted."""
    return sibsp + parch


def class_sex(pclass: Column, sex: Column) -> Column:
    """Class written as a decimal number followed directly by sex as given, e.g. ``3male``;
    NULL when either is NULL."""
    return F.concat(pclass.cast("string"), sex)


def cabin_flag(cabin: Column) -> Column:
    """``YES`` when a cabin is recorded, else ``NO``."""
    return F.when(cabin.isNull(), F.lit("NO")).otherwise(F.lit("YES"))
