"""Column casts used to type the raw sales files.

Every cast is a built-in Spark SQL expression, so casts stay inside whole-stage
code generation and never enter a Python worker.  Each cast validates its input
with an explicit pattern instead of relying on how a particular cast happens to
treat blanks, exponents or the session's ANSI setting, so results do not
depend on session settings.

The casts are written as SQL expression text (the ``*_sql`` functions take the
input as SQL text and return SQL text) and wrapped into a ``Column`` by the
public functions, which take a column name.  A whole table's projection is
then built in a handful of calls into the JVM rather than thousands.

Strict casts fail the job through ``raise_error``.  Spark evaluates lazily and
prunes columns nobody reads, so a strict cast only fails when its column is
actually produced, for example when the typed table is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number literal: optional sign, digits with an optional fraction
# (or a bare fraction), and an optional exponent.  "1,234.50", "$19.99",
# "12.5.0", "NaN" and "Infinity" do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# An integer literal: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A plain decimal number without a fraction other than zeros.
WHOLE_PATTERN = r"^[+-]?([0-9]+[.]?0*|[.]0+)$"

def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal for SQL text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _fail_sql(message: str, x: str) -> str:
    return f"raise_error(concat({text(message)}, coalesce(cast({x} AS string), 'NULL')))"


def is_number_sql(x: str) -> str:
    return f"({x} RLIKE {text(NUMBER_PATTERN)})"


def _digits_sql(x: str) -> tuple[str, str]:
    """For a number with an exponent: all its digits, and how many of them stand before the point.

    Both are taken from the text, so no digit is lost to rounding.  Beyond twenty zeros
    after its digits a number other than zero exceeds 64 bits anyway.
    """
    digits = f"regexp_replace({x}, '^[+-]|[.]|[eE].*$', '')"
    exponent = (
        f"coalesce(try_cast(regexp_extract({x}, '[eE]([+-]?[0-9]+)$', 1) AS int), "
        f"CASE WHEN {x} RLIKE '[eE]-' THEN -1000000000 ELSE 1000000000 END)"
    )
    whole = f"length(regexp_extract({x}, '^[+-]?([0-9]*)', 1)) + {exponent}"
    return digits, f"greatest(0, least({whole}, length({digits}) + 20))"


def whole_part_sql(x: str) -> str:
    """The number in the text without its fraction; NULL for junk or beyond 64 bits.

    The fraction is cut off as text, so no rounding can carry into the whole part.
    """
    digits, count = _digits_sql(x)
    return (
        f"CASE WHEN {x} RLIKE {text(INTEGER_PATTERN)} THEN try_cast({x} AS bigint) "
        f"WHEN {x} RLIKE '^[+-]?[.][0-9]+$' THEN 0L "
        f"WHEN {x} RLIKE '^[+-]?[0-9]+[.][0-9]*$' THEN try_cast(substring_index({x}, '.', 1) AS bigint) "
        f"WHEN {is_number_sql(x)} THEN "
        f"try_cast(concat(CASE WHEN {x} LIKE '-%' THEN '-0' ELSE '0' END, rpad({digits}, {count}, '0')) AS bigint) END"
    )


def whole_number_sql(x: str) -> str:
    """The number in the text if it has no fraction and fits 64 bits, else NULL."""
    digits, count = _digits_sql(x)
    return (
        f"CASE WHEN {x} RLIKE {text(WHOLE_PATTERN)} THEN {whole_part_sql(x)} "
        f"WHEN {x} RLIKE '[eE]' AND {is_number_sql(x)} AND NOT substring({digits}, {count} + 1) RLIKE '[1-9]' "
        f"THEN {whole_part_sql(x)} END"
    )


def int_strict_sql(x: str, name: str = "value", typed: bool = False) -> str:
    # coalesce evaluates the value once and only reaches the error when it is
    # NULL.
    value = f"cast({x} AS bigint)" if typed else whole_part_sql(x)
    fail = _fail_sql(f"strict integer cast failed for {name}: ", x)
    return f"coalesce({value}, {fail})"


def int_nullable_sql(x: str, name: str = "value") -> str:
    fail = _fail_sql(f"nullable integer cast failed for {name}: ", x)
    text_of = f"cast({x} AS string)"
    return f"CASE WHEN {x} IS NOT NULL THEN coalesce({whole_number_sql(text_of)}, {fail}) END"


def decimal_lenient_sql(x: str, precision: int = 19, scale: int = 4) -> str:
    return f"CASE WHEN {is_number_sql(x)} THEN try_cast({x} AS decimal({precision},{scale})) END"


def double_lenient_sql(x: str) -> str:
    return (
        f"CASE WHEN {is_number_sql(x)} AND abs(try_cast({x} AS double)) != double('Infinity') "
        f"THEN try_cast({x} AS double) END"
    )


def bool_truthy_sql(x: str) -> str:
    s = f"cast({x} AS string)"
    zero = f"({is_number_sql(s)} AND try_cast({s} AS double) = 0D)"
    return f"CASE WHEN lower({s}) = 'false' OR coalesce({zero}, false) THEN false ELSE true END"


def _column(sql: str) -> Column:
    return F.expr(sql)


def cast_int_strict(name: str, label: str | None = None, typed: bool = False) -> Column:
    """Integer the text denotes, truncated toward zero; NULL or junk fails the job.

    ``7.0`` gives 7 and ``-1.9`` gives -1.  Every digit of large ids is kept,
    which a cast through double would not do.  With
    ``typed`` the input is already an integer column and is only checked for
    NULL.
    """
    return _column(int_strict_sql(ident(name), label or name, typed))


def cast_int_nullable(name: str, label: str | None = None) -> Column:
    """Integer that keeps NULL; ``274.0`` gives 274; a fraction, junk or a number beyond 64 bits fails the job."""
    return _column(int_nullable_sql(ident(name), label or name))


def cast_decimal_lenient(name: str, precision: int = 19, scale: int = 4) -> Column:
    """Decimal rounded to ``scale`` places; anything but a number literal is NULL.

    Money is held as a decimal so that sums are exact and do not depend on the
    order in which partitions are combined.  Values too large for the type are
    NULL as well.
    """
    return _column(decimal_lenient_sql(ident(name), precision, scale))


def cast_double_lenient(name: str) -> Column:
    """Double from a number literal; junk, overflow to infinity and NaN are NULL."""
    return _column(double_lenient_sql(ident(name)))


def cast_bool_truthy(name: str) -> Column:
    """Flag by truthiness: ``False`` in any case or a number equal to zero is false.

    Everything else is true, a missing value and text such as ``no`` included,
    as a truthiness test on the raw value gives.
    """
    return _column(bool_truthy_sql(ident(name)))


def cast_string(name: str) -> Column:
    """Identifier as text, keeping leading zeros and NULL."""
    return F.col(ident(name)).cast("string")


@dataclass(frozen=True)
class DateFormat:
    """One accepted date layout: a full-match pattern and how to rewrite it.

    ``rewrite`` is a regex replacement that turns a match into the
    ``yyyy-M-d[ HH:mm:ss]`` form the timestamp cast reads; None keeps the text
    as it is.  A year-month (``yyyy-MM``) is read as the first of the month.
    """

    name: str
    pattern: str
    rewrite: str | None = None


# The date layouts the sales files use.  The patterns do not overlap.
SALES_DATE_FORMATS: tuple[DateFormat, ...] = (
    DateFormat("date", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    DateFormat("datetime", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
    DateFormat("year_month", r"^[0-9]{4}-[0-9]{2}$"),
    DateFormat("month_day_year", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "$3-$1-$2"),
    DateFormat("year_month_day_slash", r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", "$1-$2-$3"),
    DateFormat("compact", r"^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3"),
)


def _gate_pattern(formats: tuple[DateFormat, ...]) -> str:
    # One full-match pattern accepting exactly the listed layouts.
    return "^(?:" + "|".join(f.pattern.strip("^$") for f in formats) + ")$"


def date_lenient_sql(x: str, formats: tuple[DateFormat, ...] = SALES_DATE_FORMATS) -> str:
    # Layouts the cast reads as they are come first (the common case: one
    # pattern test and the cast).  The others are rewritten; each rewrite
    # only changes texts in its own layout, so chaining them references the
    # input once.
    direct = tuple(f for f in formats if f.rewrite is None)
    rewritten_formats = tuple(f for f in formats if f.rewrite is not None)
    branches = []
    if direct:
        gate = f"({x} RLIKE {text(_gate_pattern(direct))})"
        branches.append(f"WHEN {gate} THEN try_cast({x} AS timestamp_ntz)")
    if rewritten_formats:
        rewritten = x
        for f in rewritten_formats:
            rewritten = f"regexp_replace({rewritten}, {text(f.pattern)}, {text(f.rewrite)})"
        gate = f"({x} RLIKE {text(_gate_pattern(rewritten_formats))})"
        branches.append(f"WHEN {gate} THEN try_cast({rewritten} AS timestamp_ntz)")
    return f"CASE {' '.join(branches)} END"


def date_mixed_sql(
    x: str, formats: tuple[DateFormat, ...] = SALES_DATE_FORMATS, name: str = "value"
) -> str:
    parsed = date_lenient_sql(x, formats)
    fail = _fail_sql(f"date parse failed for {name}: ", x)
    return f"coalesce({parsed}, CASE WHEN {x} IS NOT NULL THEN {fail} END)"


def parse_date_lenient(name: str, formats: tuple[DateFormat, ...] = SALES_DATE_FORMATS) -> Column:
    """Timestamp (no time zone) from any listed layout; other text and impossible dates are NULL.

    Only texts that fully match a listed layout pass the gate; they are then
    rewritten into the timestamp cast's form, and the cast itself rejects
    impossible dates such as 2023-02-30, so nothing is guessed.
    """
    return _column(date_lenient_sql(ident(name), formats))


def parse_date_mixed(
    name: str, formats: tuple[DateFormat, ...] = SALES_DATE_FORMATS, label: str | None = None
) -> Column:
    """Like ``parse_date_lenient``, but a non-NULL text that does not parse fails the job."""
    return _column(date_mixed_sql(ident(name), formats, label or name))


def date_format_kind_sql(x: str, formats: tuple[DateFormat, ...] = SALES_DATE_FORMATS) -> str:
    branches = " ".join(f"WHEN {x} RLIKE {text(f.pattern)} THEN {text(f.name)}" for f in formats)
    valid = f"({date_lenient_sql(x, formats)}) IS NOT NULL"
    return (
        f"CASE WHEN {x} IS NULL THEN 'null' WHEN NOT {valid} THEN 'invalid' "
        f"ELSE CASE {branches} END END"
    )


def date_format_kind(name: str, formats: tuple[DateFormat, ...] = SALES_DATE_FORMATS) -> Column:
    """Name of the layout a date text is in: a format name, ``'null'`` or ``'invalid'``.

    A text that has a layout's shape but names an impossible date, such as
    ``2023-02-30``, is ``'invalid'``.
    """
    return _column(date_format_kind_sql(ident(name), formats))
