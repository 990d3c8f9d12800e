"""Column expressions that turn canonical trip text into typed values.

Each parser returns NULL for NULL or unparseable text and never raises, in
ANSI mode or not: the text is first matched against an explicit pattern
(which allows outer white space), then cast with ``try_cast`` (which trims
it). All of it is built-in Spark SQL, so it stays inside whole-stage code
generation, and each field costs one pattern match and one cast.

Parsing rules (applied after removing outer white space):

* integers (vendor, locations): optional sign and digits, within ``int``;
  ``'01'`` is 1;
* passenger counts: a whole number within ``int``, where a zero fraction is
  allowed (``'2.0'`` is 2) and any other fraction is not;
* times: exactly ``yyyy-MM-dd HH:mm:ss``, a real calendar time, read as
  wall-clock ``timestamp_ntz`` (no zone);
* money and distance: optional minus, digits, optional point and up to two
  digits, within ``decimal(12,2)``; ``'$14.30'``, ``'12,50'``, ``'N/A'`` fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.schema import CANONICAL_COLUMNS, MONEY

# Characters removed from both ends of a field before parsing.
OUTER_WHITESPACE = " \t\r\n"
_WS = "[ \\t\\r\\n]*"

# Shapes of the accepted texts; outer white space is allowed around each.
NUMBER_PATTERN = f"^{_WS}[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+){_WS}$"
WHOLE_NUMBER_PATTERN = f"^{_WS}[+-]?[0-9]+(\\.0+)?{_WS}$"
DECIMAL_PATTERN = f"^{_WS}-?[0-9]+(\\.[0-9]{{0,2}})?{_WS}$"
TIMESTAMP_PATTERN = f"^{_WS}[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}{_WS}$"

# Which parser each canonical column uses.
COLUMN_KINDS = {
    "VendorId": "integer",
    "PickUpDateTime": "timestamp",
    "DropOffDateTime": "timestamp",
    "PickUpLocationId": "integer",
    "DropOffLocationId": "integer",
    "PassengerCount": "whole",
    "TripDistance": "decimal",
    "TipAmount": "decimal",
    "TotalAmount": "decimal",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """The text with outer white space removed."""
    return F.trim(_col(c), F.lit(OUTER_WHITESPACE))


def _when_matches(c: str | Column, pattern: str, value: Column) -> Column:
    return F.when(_col(c).rlike(pattern), value)


def parse_integer(c: str | Column) -> Column:
    """Integer text to ``int``; NULL when absent, malformed or out of range.

    ``try_cast`` to ``int`` accepts exactly an optional sign and ASCII digits
    within range, after trimming outer white space, so no pattern is needed.
    """
    return _col(c).try_cast("int")


def parse_whole_number(c: str | Column) -> Column:
    """Whole-number text (a zero fraction allowed) to ``int``."""
    value = _col(c).try_cast(MONEY).try_cast("int")
    return _when_matches(c, WHOLE_NUMBER_PATTERN, value)


def parse_decimal(c: str | Column) -> Column:
    """Plain decimal text with at most two places to ``decimal(12,2)``."""
    return _when_matches(c, DECIMAL_PATTERN, _col(c).try_cast(MONEY))


def parse_timestamp(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a wall-clock ``timestamp_ntz``."""
    return _when_matches(c, TIMESTAMP_PATTERN, _col(c).try_cast("timestamp_ntz"))


PARSERS = {
    "integer": parse_integer,
    "whole": parse_whole_number,
    "decimal": parse_decimal,
    "timestamp": parse_timestamp,
}


def parse_column(name: str, c: str | Column | None = None) -> Column:
    """Typed value of canonical column ``name`` read from ``c`` (default: itself)."""
    return PARSERS[COLUMN_KINDS[name]](name if c is None else c)


def parses(name: str, c: str | Column | None = None) -> Column:
    """TRUE when the text is NULL or parses; FALSE otherwise. Never NULL."""
    src = _col(name if c is None else c)
    return src.isNull() | parse_column(name, src).isNotNull()


def unparseable(name: str, c: str | Column | None = None) -> Column:
    """TRUE when the text is present but does not parse. Never NULL."""
    return ~parses(name, c)


def all_parse(columns=CANONICAL_COLUMNS) -> Column:
    """TRUE when every given canonical column is NULL or parses."""
    result = F.lit(True)
    for name in columns:
        result = result & parses(name)
    return result


def passenger_ok() -> Column:
    """TRUE when PassengerCount is a whole number of at least one. Never NULL."""
    count = parse_whole_number("PassengerCount")
    return F.coalesce(count >= 1, F.lit(False))


def is_valid() -> Column:
    """The Silver validation rule: at least one passenger and every field parses."""
    others = [c for c in CANONICAL_COLUMNS if c != "PassengerCount"]
    return passenger_ok() & all_parse(others)


def invalid_reason() -> Column:
    """First validation rule a canonical text row fails; NULL for a valid row."""
    pc = F.col("PassengerCount")
    others = [c for c in CANONICAL_COLUMNS if c != "PassengerCount"]
    whole = parse_whole_number(pc)
    return (
        F.when(pc.isNull() | (clean(pc) == ""), F.lit("passenger_missing"))
        .when(~pc.rlike(NUMBER_PATTERN), F.lit("passenger_unparseable"))
        .when(~pc.rlike(WHOLE_NUMBER_PATTERN), F.lit("passenger_fractional"))
        .when((whole < 1) | clean(pc).startswith("-"), F.lit("passenger_below_one"))
        .when(whole.isNull(), F.lit("passenger_unparseable"))
        .when(~all_parse(others), F.lit("field_unparseable"))
    )


def typed_columns() -> list[Column]:
    """The nine canonical columns, typed, in canonical order."""
    return [parse_column(c).alias(c) for c in CANONICAL_COLUMNS]
