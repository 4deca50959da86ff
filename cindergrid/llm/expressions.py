"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.functions.reuse import let


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in log n steps, doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(x, acc[i - stride])),
        )

    def scan(items: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(items) - 0.5, F.lit(1)))).cast(
            "int"
        )
        return F.aggregate(F.sequence(F.lit(0), last_step), items, scan_step)

    return let(values, scan)


def fingerprint(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash. Null is treated as the empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def pack_passthrough_columns(
    df: DataFrame, replaced_cols: list[str], **working_cols: Column
) -> DataFrame:
    """Pack all columns except ``replaced_cols`` into a ``row`` struct to avoid name collisions, and add ``working_cols``."""
    aliased_cols = [column.alias(name) for name, column in working_cols.items()]
    return df.drop(*replaced_cols).select(F.struct("*").alias("row"), *aliased_cols)
