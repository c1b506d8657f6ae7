"""Native Column expressions for cleaning, typing and measuring rows.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing evaluates in Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# ASCII white space only: space, tab, newline, vertical tab, form feed, carriage
# return. Other Unicode spaces (such as the no-break space) are kept on purpose.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

# Stand-in for a missing modification time when ordering and filtering rows.
EPOCH_1900 = dt.datetime(1900, 1, 1)

# Text standing for NULL inside a surrogate key: the sentinel of the widely used
# SQL macro package, so keys agree with tables built that way.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

MONEY = "decimal(10,2)"


def ntz(value: dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock time.

    Built from ISO text, so neither the Python process's zone nor the
    session zone shifts it (a plain ``lit(datetime)`` goes through both).
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _empty_to_null(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def normalize_text(c: ColumnOrName) -> Column:
    """Collapse runs of ASCII white space to one space, trim, and map '' to NULL."""
    squeezed = F.regexp_replace(_col(c).cast("string"), ASCII_WHITESPACE_RUN, " ")
    return _empty_to_null(F.trim(squeezed))


def safe_trim(c: ColumnOrName) -> Column:
    """Trim leading and trailing spaces only; inner runs and tabs survive. '' -> NULL."""
    return _empty_to_null(F.trim(_col(c).cast("string")))


def normalize_upper(c: ColumnOrName) -> Column:
    """:func:`normalize_text`, then upper case (accents are kept)."""
    return F.upper(normalize_text(c))


def standardize_type(c: ColumnOrName) -> Column:
    """Vehicle body type as stored in silver: cleaned upper case; aliases resolve later."""
    return normalize_upper(c)


def modified_at(created: ColumnOrName = "data_inclusao",
                updated: ColumnOrName = "data_atualizacao") -> Column:
    """Later of the two timestamps, a NULL counting as 1900-01-01. Never NULL."""
    floor = ntz(EPOCH_1900)
    return F.greatest(F.coalesce(_col(created), floor), F.coalesce(_col(updated), floor))


def modified_since(bound: dt.datetime, created: ColumnOrName = "data_inclusao",
                   updated: ColumnOrName = "data_atualizacao") -> Column:
    """``modified_at(created, updated) >= bound`` in a form Parquet can push down.

    ``greatest`` hides the columns from the scan's filter pushdown, while the
    equivalent disjunction does not. Valid whenever ``bound`` is after 1900-01-01.
    """
    lit = ntz(bound)
    if bound <= EPOCH_1900:
        return modified_at(created, updated) >= lit
    return (_col(created) >= lit) | (_col(updated) >= lit)


def money_cast(c: ColumnOrName) -> Column:
    """Cast to decimal(10,2), rounding half away from zero; a value that does not fit raises.

    Under ANSI mode the cast itself raises; without it the cast would give NULL,
    so a non-NULL input with a NULL result raises explicitly.
    """
    value = _col(c)
    money = value.cast(MONEY)
    return (F.when(value.isNotNull() & money.isNull(),
                   F.raise_error(F.concat(F.lit("amount does not fit decimal(10,2): "),
                                          value.cast("string"))))
            .otherwise(money).cast(MONEY))


def month_bucket(ts: ColumnOrName) -> Column:
    """``YYYY-MM`` text of a timestamp; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Lower-case MD5 hex of the columns' text joined by '-', NULL written as a sentinel."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def safe_divide(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Double ratio; NULL when either side is NULL or the denominator is 0.

    Operands are cast to double before dividing so decimal sums keep full
    precision instead of Spark's six-place decimal division.
    """
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return F.when(d == F.lit(0.0), F.lit(None).cast("double")).otherwise(n / d)


def percentage_change(cur: ColumnOrName, prev: ColumnOrName) -> Column:
    """(cur - prev) / prev as a fraction; NULL for a NULL or zero previous value."""
    c, p = _col(cur), _col(prev)
    return safe_divide(c - p, p)


def mean_of(sum_col: ColumnOrName, count_col: ColumnOrName) -> Column:
    """Average from an exact decimal sum and a non-NULL count, as a double."""
    return safe_divide(sum_col, count_col)


def classify_discount(list_price: ColumnOrName, paid: ColumnOrName) -> Column:
    """Discount class of a sale.

    NULL list price -> NULL; paid above list -> 'com_acrescimo'; below ->
    'com_desconto'; otherwise (equal, or paid unknown) -> 'sem_desconto'.
    """
    lp, pd = _col(list_price), _col(paid)
    return (F.when(lp.isNull(), F.lit(None).cast("string"))
            .when(pd > lp, F.lit("com_acrescimo"))
            .when(pd < lp, F.lit("com_desconto"))
            .otherwise(F.lit("sem_desconto")))


def null_default_abs_diff(a: ColumnOrName, b: ColumnOrName) -> Column:
    """abs(coalesce(a, 0) - coalesce(b, 0))."""
    return F.abs(F.coalesce(_col(a), F.lit(0)) - F.coalesce(_col(b), F.lit(0)))


def composite_text_key(a: ColumnOrName, b: ColumnOrName, sep: str = "|") -> Column:
    """a || sep || b; NULL when either part is NULL."""
    return F.concat(_col(a).cast("string"), F.lit(sep), _col(b).cast("string"))


def minutes_before(ts: ColumnOrName, minutes: int) -> Column:
    """Timestamp shifted back by a whole number of minutes."""
    return _col(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def day_limit(today: dt.date, days: int = 1) -> dt.datetime:
    """Midnight at the start of ``today + days``: the latest acceptable timestamp."""
    return dt.datetime.combine(today + dt.timedelta(days=days), dt.time())


__all__ = [
    "ASCII_WHITESPACE_RUN", "EPOCH_1900", "MONEY", "SURROGATE_NULL",
    "classify_discount", "composite_text_key", "day_limit", "mean_of",
    "minutes_before", "modified_at", "modified_since", "money_cast",
    "month_bucket", "normalize_text", "normalize_upper", "ntz", "null_default_abs_diff",
    "percentage_change", "safe_divide", "safe_trim", "standardize_type",
    "surrogate_key",
]
