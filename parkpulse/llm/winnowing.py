"""Document fingerprinting with winnowing (Schleimer, Wilkerson and Aiken, 2003).

Computes a rolling hash over token k-grams and keeps the minimum hash of each window with its
position. Two texts that share ``gram + window - 1`` consecutive tokens are guaranteed to share a
fingerprint. Uses only built-in array functions within each row, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from parkpulse.llm.columns import bind, binary_search_floor, coalesce_empty

GRAM = 5
WINDOW = 8

# Thai, kana and Han are written without spaces, so each of their characters is a token.
UNSPACED = r"\x{0E00}-\x{0E7F}\x{3040}-\x{9FFF}"
TOKEN_PATTERN = rf"[^\x20\x09-\x0D{UNSPACED}]+|[{UNSPACED}]"

# A fold copies its array at each step, so restart the rolling hash at this interval to stay linear.
GRAMS_PER_ROLL = 16


def fingerprint_documents(
    docs: DataFrame, gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """Add a ``fingerprints`` column by applying :func:`winnow` to ``text``.

    Rows are processed independently: duplicates get identical fingerprints, and empty input
    produces empty output.
    """
    return docs.withColumn("fingerprints", winnow("text", gram, window))


def winnow(text: Column | str, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Return a text's ordered fingerprints as structs of 0-based token ``position`` and ``hash``.

    Ties within a window resolve to the rightmost minimum. A text shorter than a k-gram or window is
    treated as a single k-gram or window. Null or blank text has no fingerprints. Time and memory
    are linear in the text length.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be 1 or more")
    tokens = regexp_extract_all(coalesce_empty(text), lit(TOKEN_PATTERN), 0)

    def select_fingerprints(hashes: Column) -> Column:
        minima = bind(
            rolling_hashes(hashes, gram), lambda grams: _window_minima(grams, window)
        )
        return when(F.size(hashes) > 0, minima).otherwise(array())

    return bind(transform(tokens, lambda token: xxhash64(token)), select_fingerprints)


def rolling_hashes(hashes: Column, gram: int) -> Column:
    """Compute the cyclic polynomial hash of every ``gram`` consecutive ``hashes``."""
    last_start = greatest(F.size(hashes) - gram, lit(0))

    def append_next_hash(acc: Column, start: Column) -> Column:
        outgoing = hashes[start - 1]
        incoming = hashes[start + gram - 1]
        partial_hash = _rotate_left(element_at(acc, -1), 1).bitwiseXOR(
            _rotate_left(outgoing, gram)
        )
        return concat(acc, array(partial_hash.bitwiseXOR(incoming)))

    def hash_chunk(start: Column) -> Column:
        first_hash = aggregate(
            F.slice(hashes, start + 1, gram),
            lit(0).cast("long"),
            lambda acc, token_hash: _rotate_left(acc, 1).bitwiseXOR(token_hash),
        )
        starts = sequence(start, least(start + GRAMS_PER_ROLL - 1, last_start))
        return aggregate(
            F.slice(starts, 2, GRAMS_PER_ROLL), array(first_hash), append_next_hash
        )

    return flatten(
        transform(sequence(lit(0), last_start, lit(GRAMS_PER_ROLL)), hash_chunk)
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprint arrays by hash, or 1 if both are empty."""
    intersection_size = F.size(array_intersect(left["hash"], right["hash"]))
    union_size = F.size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def matched_positions(left: Column, right: Column) -> Column:
    """Return the token positions of ``left`` fingerprints whose hash also occurs in ``right``."""

    def filter_matches(hashes: Column) -> Column:
        return F.filter(
            left,
            lambda fp: get(hashes, binary_search_floor(hashes, fp.hash)) == fp.hash,
        )

    return bind(sort_array(right["hash"]), filter_matches)["position"]


def format_fingerprints(fingerprints: Column) -> Column:
    """Format fingerprints as space-separated ``position:hash`` pairs, with the hash in hex."""
    formatted = transform(
        fingerprints, lambda fp: concat_ws(":", fp["position"], F.hex(fp["hash"]))
    )
    return array_join(formatted, " ")


def _window_minima(hashes: Column, window: int) -> Column:
    """Find the position and hash of each window's minimum, doubling the range on each pass."""

    def argmin(left: Column, right: Column) -> Column:
        return when(hashes[right] <= hashes[left], right).otherwise(left)

    def widen_window(positions: Column, offset: int) -> Column:
        return bind(
            positions, lambda arr: zip_with(arr, F.slice(arr, offset + 1, size), argmin)
        )

    size, width = F.size(hashes), 1
    min_positions = sequence(lit(0), size - 1)
    while width < window:
        step = min(width, window - width)
        min_positions = widen_window(min_positions, step)
        width = width + step
    return transform(
        array_distinct(F.slice(min_positions, 1, greatest(size - window + 1, lit(1)))),
        lambda position: struct(
            position.alias("position"), hashes[position].alias("hash")
        ),
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits % 64).bitwiseOR(shiftrightunsigned(value, -bits % 64))
