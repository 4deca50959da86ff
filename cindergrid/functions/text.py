"""Strict parsers for the feeds' text fields. Malformed input yields null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would also accept "2019-8-3" and "2019-08".
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIME_PATTERN = r"\A\d{1,4}\z"


def finite_decimal(text: Column) -> Column:
    """Parse decimal ``text`` as a finite double, ignoring surrounding spaces.

    The cast alone would also accept control characters at either end, "NaN", "1d" and "0x1p3". Rejecting
    those by checking the first and last character takes half the time of a regular expression.
    """
    text = F.trim(text)
    has_valid_ends = (text >= "+") & F.substring(text, -1, 1).between(".", "9")
    number = F.when(
        has_valid_ends & ~text.contains("x") & ~text.contains("X"), text
    ).try_cast("double")
    # Overflow yields infinity, and infinity minus itself is NaN. A comparison would make Spark parse twice.
    return F.nanvl(number - (number - number), F.lit(None))


def valid_day(text: Column) -> Column:
    """Parse ``text`` as a date, or return null unless it is a valid date in exactly ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_DATE_PATTERN), text).try_cast("date")


def minute_of_day(text: Column) -> Column:
    """Parse ``HHMM`` text as minutes since midnight, or null if invalid. Leading zeros are optional."""
    hhmm = F.when(text.rlike(_TIME_PATTERN), text).cast("int")
    hour, minute = F.floor(hhmm / 100), hhmm % 100
    return F.when((hour < 24) & (minute < 60), hour * 60 + minute)


def plain_decimal(number: Column) -> Column:
    """Format ``number`` as the shortest string with a decimal place and no exponent, such as 39.0 or 0.0001."""
    # No double needs more than 340 decimal places.
    return F.call_function("format_number", number + 0.0, F.lit("0.0" + "#" * 339))
