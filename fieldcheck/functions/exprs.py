"""Column expressions shared by the reports, measures and checks.

All of them are built-in Spark expressions and stay inside whole-stage codegen,
except :func:`name_key`, which needs Unicode normalisation and runs as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import COMPLIANT, DEFAULT_AS_OF, DEFAULT_CYCLE_DAYS, OVERDUE

DateLike = str | dt.date | Column | None


def to_date_value(as_of: str | dt.date) -> dt.date:
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def as_of_date(as_of: DateLike = DEFAULT_AS_OF) -> Column:
    """A date literal for the reporting date; ``None`` means today's date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(to_date_value(as_of))


def int_div(a: Column, b: Column) -> Column:
    """Integer division of two whole-number columns, truncating (SQL ``div``)."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def half_up(numerator: Column, denominator: Column, scale: int, precision: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` decimals.

    Both inputs are non-negative whole numbers. The scaled result is computed in
    integer arithmetic, ``(2 * n * 10^s + d) div (2 * d)``, so no binary fraction
    and no intermediate decimal rounding can move a value across a rounding
    boundary. A zero or NULL denominator gives NULL.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    factor = 10**scale
    scaled = int_div(F.lit(2 * factor) * n + d, F.lit(2) * d)
    value = scaled.cast(T.DecimalType(38, 0)) / F.lit(Decimal(factor))
    return F.when(d > 0, value.cast(T.DecimalType(precision, scale)))


def pct(part: Column, whole: Column, scale: int = 1, precision: int = 5) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    return half_up(F.lit(100) * part.cast("long"), whole, scale, precision)


def next_due(last_inspection: Column, install: Column, cycle_days: int = DEFAULT_CYCLE_DAYS) -> Column:
    """Last inspection date, or install date when never inspected, plus ``cycle_days`` days."""
    return F.date_add(F.coalesce(last_inspection, install), F.lit(int(cycle_days)))


def status_for(due: Column, as_of: DateLike = DEFAULT_AS_OF) -> Column:
    """``Overdue`` when due strictly before ``as_of``, else ``Compliant`` (due today is compliant)."""
    return F.when(due < as_of_date(as_of), F.lit(OVERDUE)).otherwise(F.lit(COMPLIANT))


def is_status(status: Column, value: str) -> Column:
    """Exact, case-sensitive status test that is false (never NULL) for a NULL status."""
    return F.coalesce(status == F.lit(value), F.lit(False))


def month_label(d: Column) -> Column:
    """A date as its calendar month, ``yyyy-MM``."""
    return F.date_format(d, "yyyy-MM")


def is_blank_name(name: Column) -> Column:
    """NULL, empty or only U+0020 spaces. Tabs and no-break spaces make a name non-blank."""
    return name.isNull() | (F.rtrim(name) == F.lit(""))


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.datediff(end, start)


_SPACES = re.compile(r"\s+")


def normalise_name(value: str | None) -> str | None:
    """NFKC, trimmed, inner white space collapsed to one space, Unicode lower case."""
    if value is None:
        return None
    text = unicodedata.normalize("NFKC", value)
    text = _SPACES.sub(" ", text.strip()).lower()
    return text


@F.pandas_udf(T.StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(normalise_name, na_action="ignore")


def name_key(name: Column) -> Column:
    """Normalised customer name used to spot one account entered under several IDs."""
    return _name_key_udf(name)
