"""Column expressions shared by several operators. All run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    lit,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

_PREFIX_SUM_BLOCK_SIZE = 256


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to bigint and ``text`` with nulls replaced by empty strings."""
    return documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def document_key() -> Column:
    """Return a composite ``key`` of id and text hash, which distinguishes texts with duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def with_document_key(documents: DataFrame) -> DataFrame:
    """Return each row's ``key`` and the full row, nested in a ``document`` struct to avoid column name collisions."""
    return documents.select(document_key(), struct("*").alias("document"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Used directly in a lambda, it is recomputed per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_sums(array_col: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def append_sum(acc: Column, x: Column) -> Column:
        return concat(acc, array(element_at(acc, -1) + x))

    def sum_in_blocks(values: Column) -> Column:
        def append_block(acc: Column, offset: Column) -> Column:
            block = aggregate(
                F.slice(values, offset + 1, _PREFIX_SUM_BLOCK_SIZE),
                F.slice(acc, -1, 1),
                append_sum,
            )
            return concat(acc, F.slice(block, 2, _PREFIX_SUM_BLOCK_SIZE))

        offsets = sequence(lit(0), size(values), lit(_PREFIX_SUM_BLOCK_SIZE))
        return F.slice(
            aggregate(offsets, array(lit(0)).cast("array<bigint>"), append_block),
            2,
            size(values),
        )

    return bind_once(array_col, sum_in_blocks)
