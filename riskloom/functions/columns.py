"""Column expressions shared by the jobs. All run inside the JVM (no Python per row)."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(c: Column | str) -> Column:
    """Text in exact ``yyyy-MM-dd`` form that names a real calendar day, as a date; anything else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def text_to_double(c: Column | str, default: float = 0.0) -> Column:
    """Amount text to a number: blanks around it ignored, ``NA`` or unparsable gives ``default``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(_try_double(c), F.lit(default))


def _try_double(c: Column) -> Column:
    v = F.trim(c)
    # Only plain decimal text counts as a number ("NaN", "Infinity" and the like do not).
    return F.when(v.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), v.try_cast("double"))


def text_to_int(c: Column | str, default: int = 0) -> Column:
    """Integer code text to an int, ``NA``/null/unparsable gives ``default``."""
    c = F.col(c) if isinstance(c, str) else c
    v = F.trim(c)
    return F.coalesce(F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("int")), F.lit(default))


def sum_columns(cols: list[Column]) -> Column:
    return reduce(add, cols)


def whole_years(start: Column, end: Column) -> Column:
    """Completed calendar years from ``start`` to ``end``."""
    before_birthday = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return (F.year(end) - F.year(start) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def stable_id(*parts: Column | str) -> Column:
    """Identifier derived from natural keys: the same on every rerun over the same input."""
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("\u0000")) for p in parts]
    h = F.sha2(F.concat_ws("\u001f", *cols), 256)
    # Lay the first 32 hex digits out like a UUID so downstream tools accept it as one.
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def severity_rank(c: Column | str, levels: tuple[str, ...] = ("critical", "high", "medium")) -> Column:
    """Sort key for severities: listed levels first in order, anything else after."""
    c = F.col(c) if isinstance(c, str) else c
    expr = F.lit(len(levels) + 1)
    for i, level in reversed(list(enumerate(levels, start=1))):
        expr = F.when(c == level, i).otherwise(expr)
    return expr


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0.0 when den is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def blank(c: Column) -> Column:
    """True when null, empty or only whitespace."""
    return c.isNull() | (F.trim(c) == "")
