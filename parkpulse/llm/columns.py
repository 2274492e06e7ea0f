"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    regexp_extract_all,
    size,
    struct,
    when,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words without normalizing them; null gives an empty array."""
    return regexp_extract_all(coalesce_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, as defined by :func:`split_words`."""
    return size(split_words(text)).cast("long")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def binary_search_floor(values: Column, target: Column) -> Column:
    """Return the index of the last element <= ``target`` in sorted ``values``, or 0 if none."""

    def advance(index: Column, stride: Column) -> Column:
        return when(get(values, index + stride) <= target, index + stride).otherwise(
            index
        )

    return aggregate(lit([1 << power for power in range(30, -1, -1)]), lit(0), advance)


def call_udf_once(udf: Callable[..., Column], *args: Column | str) -> Column:
    """Call ``udf`` as nondeterministic so the optimizer won't duplicate it in a later filter."""
    return udf.asNondeterministic()(*args)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row_with(
    packed_df: DataFrame, new_columns: Mapping[str, Column]
) -> DataFrame:
    """Unpack the :func:`pack_row` struct and add ``new_columns``, replacing same-named columns."""
    names = packed_df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): value.alias(name) for name, value in new_columns.items()}
    return packed_df.select(*columns.values())
