"""Column expressions for scalar conversions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Skips a URL's scheme and authority and captures its path. Based on RFC 3986, appendix B.
URL_PATH_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"


def named(name: str) -> Column:
    """Reference a column by its literal ``name``, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def flag(text: Column) -> Column:
    """Parse ``true`` or a non-zero integer as true, ``false`` or zero as false, otherwise null.

    Matching is case-insensitive and does not trim whitespace. Spark's built-in cast would also
    accept ``yes`` and `` 1``, and would reject ``2``. Common values are checked first to avoid
    evaluating the regexes.
    """
    return (
        F.when(text.isin("1", "true"), True)
        .when(text.isin("0", "false"), False)
        .when(text.rlike(r"(?i)\A(true|[+-]?0*[1-9][0-9]*)\z"), True)
        .when(text.rlike(r"(?i)\A(false|[+-]?0+)\z"), False)
    )


def whole_number(number: Column) -> Column:
    """Round to the nearest integer, with ties away from zero. NaN becomes null."""
    return F.round(F.nanvl(number, F.lit(None))).cast("long")


def parse_rounded_long(text: Column) -> Column:
    """Parse a number in any notation and round it exactly to a long; null if invalid or too big."""
    return F.round(text.try_cast("decimal(38,12)")).try_cast("long")


def url_path(url: Column | str) -> Column:
    """Extract the undecoded path of an absolute or relative URL; empty if it has none."""
    return F.regexp_extract(url, URL_PATH_PATTERN, 1)
