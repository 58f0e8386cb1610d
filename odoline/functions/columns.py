"""Column-level building blocks.

Everything here returns a ``Column`` built from Spark's own functions, so
expressions stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading white space, then day-month-year with one- or two-digit day and
# month and a four-digit year; anything after it is ignored.
DAY_FIRST_DATE_PATTERN = r"^\s*(\d{1,2}-\d{1,2}-\d{4})"

# A plain decimal number with optional sign and white space around it.
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?\d+(\.\d+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_first_date(text: str | Column) -> Column:
    """Parse day-first text such as ``7-1-2021`` or ``07-01-2021 00:00:00``.

    Text that does not start with a real calendar date in that form
    (ISO dates, two-digit years, ``00-00-0000``, ``31-02-2021``) gives NULL
    instead of failing the job.
    """
    head = F.regexp_extract(_col(text), DAY_FIRST_DATE_PATTERN, 1)
    return F.try_to_date(head, "d-M-yyyy")


def decimal_text_is_valid(text: str | Column) -> Column:
    """True when the text, with ',' read as the decimal point, is a plain number."""
    return F.coalesce(F.translate(_col(text), ",", ".").rlike(DECIMAL_TEXT_PATTERN), F.lit(False))


def parse_decimal_text(text: str | Column, scale: int = 2) -> Column:
    """Decimal-comma or decimal-point counter text as a double rounded half up.

    Thousands separators are not understood, so ``1.234,56`` is unreadable.
    Unreadable text, NULL and NaN give 0.
    """
    dotted = F.translate(_col(text), ",", ".")
    value = F.when(dotted.rlike(DECIMAL_TEXT_PATTERN), F.trim(dotted).try_cast("double"))
    return F.round(F.coalesce(value, F.lit(0.0)), scale)



def read_counter(text: str | Column, scale: int = 2) -> Column:
    """Counter text as a rounded double; its last ',' or '.' is the decimal mark, earlier ones are dropped.

    So ``1.234,56`` is 1234.56.  NULL and text that still is no plain number give NULL.
    """
    marked = F.translate(F.regexp_replace(_col(text), r"[,.](?=[^,.]*[,.])", ""), ",", ".")
    return F.round(F.when(marked.rlike(DECIMAL_TEXT_PATTERN), F.trim(marked).try_cast("double")), scale)


def days_between(end: str | Column, start: str | Column) -> Column:
    """Whole days from ``start`` to ``end``; NULL when either is NULL."""
    return F.datediff(_col(end), _col(start))



def order_names(leading, available, tail=()) -> list[str]:
    """Sort columns: ``leading``, then those ``tail`` columns that are present."""
    return list(leading) + [c for c in tail if c in available and c not in leading]


def ascending_order(leading, available, tail=()) -> list[Column]:
    """Ascending, NULLs-first sort keys: ``leading``, then the ``tail`` columns present."""
    return [F.col(c).asc_nulls_first() for c in order_names(leading, available, tail)]


def all_not_null(columns: Iterable[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
