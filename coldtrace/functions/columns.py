"""Small column expressions used across operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double column with NaN turned into null, so NaN never compares as an outlier."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def is_missing(c: str | Column) -> Column:
    """True when a channel value is null or NaN."""
    x = col(c)
    return x.isNull() | F.isnan(x)


def as_flag(predicate: Column) -> Column:
    """0/1 integer flag; a null predicate counts as 0."""
    return F.coalesce(predicate.cast("int"), F.lit(0))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (ANSI division by zero would raise)."""
    return F.try_divide(num, F.when(den != 0, den))


def zero_if_undefined(num: Column, den: Column) -> Column:
    """num / den, 0.0 when the denominator is 0 (the metric convention for empty classes)."""
    return F.coalesce(safe_ratio(num.cast("double"), den.cast("double")), F.lit(0.0))


def modified_z(x: Column, median: Column, mad: Column) -> Column:
    """Iglewicz-Hoaglin modified z-score 0.6745 (x - median) / mad."""
    return F.lit(0.6745) * (x - median) / mad


def mad_floor(mad: Column, floor: float = 1e-9) -> Column:
    """Median absolute deviation raised to a floor, so a constant series does not divide by 0."""
    return F.when(mad.isNotNull(), F.greatest(mad, F.lit(floor)))


def facility_key_of(names: "pd.Series") -> "pd.Series":
    """Fold facility names for matching: NFKC, en dash to hyphen, trimmed, single spaces, lower case."""
    import unicodedata

    def fold(name):
        if name is None:
            return None
        text = unicodedata.normalize("NFKC", name).replace("\u2013", "-")
        return " ".join(text.split()).lower()

    return names.map(fold)


@F.pandas_udf(T.StringType())
def _facility_key_udf(names: "pd.Series") -> "pd.Series":
    return facility_key_of(names)


def facility_key(c: str | Column) -> Column:
    """Column form of facility_key_of; apply it to distinct names, not to every reading."""
    return _facility_key_udf(col(c))
