"""Expressions for inspecting landed payloads, which may be valid data, error pages or arbitrarily truncated."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cindergrid.columns import REQUIRED_FIELDS

# A body is flagged if its first 50 characters contain the error keyword; reports include its first 300.
ERROR_KEYWORD = "error"
ERROR_SEARCH_CHARACTERS = 50
EXCERPT_CHARACTERS = 300
# A UTF-8 character takes at most four bytes.
EXCERPT_BYTES = 4 * EXCERPT_CHARACTERS


def looks_like_error(body: Column) -> Column:
    """Check whether a body starts like an error response. The services return some errors with a success status."""
    # Avoid lower(), whose first call takes seconds per JVM. No non-ASCII letter lowercases to a letter of the keyword.
    return F.substring(body, 1, ERROR_SEARCH_CHARACTERS).rlike(f"(?i){ERROR_KEYWORD}")


def excerpt(body: Column) -> Column:
    """Truncate a body to the excerpt length used in reports."""
    return F.substring(body, 1, EXCERPT_CHARACTERS)


def size_bytes(body: Column) -> Column:
    """Return the size of a body in UTF-8 bytes."""
    return F.octet_length(body).cast("bigint")


def header_line(body: Column) -> Column:
    """Return the first line, without its trailing LF or CRLF."""
    first_line = F.substring_index(body, "\n", 1)
    ends_in_crlf = first_line.endswith("\r") & body.contains("\n")
    return F.when(ends_in_crlf, F.left(first_line, F.length(first_line) - 1)).otherwise(
        first_line
    )


def data_lines(body: Column) -> Column:
    """Return the non-empty lines after the header."""
    lines = F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.array_remove(F.slice(lines, 2, F.size(lines)), "")


def split_fields(line: Column) -> Column:
    """Split a CSV line on commas. The detection service never quotes fields."""
    return F.split(line, ",")


def has_detection_header(body: Column) -> Column:
    """Check whether the header contains every required field, in any order."""
    return (
        F.size(F.array_except(F.lit(REQUIRED_FIELDS), split_fields(header_line(body))))
        == 0
    )
