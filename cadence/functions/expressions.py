"""Scalar column expressions of the sales model.

All of them are built-in Spark expressions, so they fuse into the surrounding
projection and run inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_missing(c: Column | str, value: str = "N/A") -> Column:
    """Replace NULL with a constant; every other value is kept as it is."""
    return F.coalesce(_col(c), F.lit(value))


@dataclass(frozen=True)
class CategoryRule:
    """Gives ``category`` to a subcategory equal to one of ``names`` or containing one of ``substrings``."""

    category: str
    names: tuple[str, ...] = ()
    substrings: tuple[str, ...] = ()


# Rules that fill a missing product category from its subcategory.  The first
# match wins; matching is case-sensitive and untrimmed, and no rule gives Bikes.
CATEGORY_RULES: tuple[CategoryRule, ...] = (
    CategoryRule("Clothing", ("Gloves", "Shorts", "Socks", "Tights", "Vests")),
    CategoryRule("Accessories", ("Locks", "Lights", "Headsets", "Helmets", "Pedals", "Pumps")),
    CategoryRule("Components", ("Wheels", "Saddles"), ("Frames",)),
    CategoryRule("Clothing", ("Caps", "Jerseys", "Bib-Shorts")),
    CategoryRule(
        "Accessories",
        ("Panniers", "Bottles and Cages", "Bike Racks", "Cleaners", "Bike Stands",
         "Hydration Packs", "Fenders"),
    ),
    CategoryRule(
        "Components",
        ("Forks", "Derailleurs", "Brakes", "Cranksets", "Chains", "Bottom Brackets",
         "Tires and Tubes"),
    ),
)


def category_rules_sql(sub: str, rules: tuple[CategoryRule, ...] = CATEGORY_RULES) -> str:
    """The rules as one SQL CASE over the subcategory expression ``sub``."""
    from cadence.functions.coerce import text

    branches = []
    for rule in rules:
        tests = []
        if rule.names:
            tests.append(f"{sub} IN ({', '.join(text(n) for n in rule.names)})")
        tests += [f"contains({sub}, {text(s)})" for s in rule.substrings]
        if tests:
            branches.append(f"WHEN {' OR '.join(tests)} THEN {text(rule.category)}")
    if not branches:
        return "CAST(NULL AS string)"
    return f"CASE {' '.join(branches)} END"


def category_from_subcategory(
    subcategory: str, rules: tuple[CategoryRule, ...] = CATEGORY_RULES
) -> Column:
    """Category the first matching rule gives, or NULL; a NULL subcategory matches nothing."""
    from cadence.functions.coerce import ident

    return F.expr(category_rules_sql(ident(subcategory), rules))


def derive_category(
    category: str, subcategory: str, rules: tuple[CategoryRule, ...] = CATEGORY_RULES
) -> Column:
    """Keep a present category; fill a missing one from the subcategory rules."""
    return F.coalesce(F.col(category), category_from_subcategory(subcategory, rules))


def _weekdays_before(day_number: Column) -> Column:
    # Weekdays among the days numbered 0 .. x-1, where day 0 is a Monday.
    rest = F.pmod(day_number, F.lit(7))
    # The difference is a multiple of 7, so the division is exact.
    weeks = ((day_number - rest) / F.lit(7)).cast("bigint")
    return weeks * F.lit(5) + F.least(rest, F.lit(5))


def day_number(c: Column | str) -> Column:
    """Days since Monday 1969-12-29 (three days before the epoch) of a date's calendar day."""
    return F.unix_date(F.to_date(_col(c))) + F.lit(3)


def business_days_between_days(start_day: Column, end_day: Column) -> Column:
    """``business_days_between`` on day numbers from ``day_number``."""
    forward = _weekdays_before(end_day) - _weekdays_before(start_day)
    backward = _weekdays_before(end_day + 1) - _weekdays_before(start_day + 1)
    return F.when(end_day >= start_day, forward).otherwise(backward).cast("double")


def business_days_between(start: Column | str, end: Column | str) -> Column:
    """Monday-to-Friday dates in ``[start, end)`` by calendar date, as DOUBLE.

    Time of day is ignored and there are no holidays.  When ``end`` is earlier,
    the result is minus the weekdays in ``(end, start]``.  NULL if either side is
    NULL.  A closed form over day numbers, so it costs a few integer operations
    per row and needs no calendar table.
    """
    return business_days_between_days(day_number(start), day_number(end))


def line_extended_price(
    qty: Column | str, unit_price: Column | str, unit_discount: Column | str
) -> Column:
    """``qty * (unit_price - unit_discount)``: the discount is an amount per unit, not a rate."""
    value = _col(qty) * (_col(unit_price) - _col(unit_discount))
    return value.cast("decimal(38,4)")


def extract_year(c: Column | str) -> Column:
    """Calendar year of a date or timestamp, as INT."""
    return F.year(_col(c)).cast("int")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month, as DATE."""
    return F.trunc(F.to_date(_col(c)), "month")


WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def weekday_name(c: Column | str) -> Column:
    """English weekday name of a date, independent of the JVM locale."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    day = F.to_date(_col(c))
    # weekday() is 0 for Monday.
    return F.when(day.isNotNull(), F.element_at(names, F.weekday(day) + F.lit(1)))
