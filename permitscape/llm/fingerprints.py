"""Bottom-k fingerprints of word shingles (Broder, 1997), using native Spark expressions.

A sketch is the sorted array of the k smallest distinct 64-bit hashes of a set. It is a uniform
sample of that set, and sketches can be merged to get the sketch of a union. Estimates are exact
for sets of fewer than k shingles, and otherwise have a relative error near 1 / sqrt(k).
All sketches combined in one expression must have been built with the same k.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from permitscape.functions.arrays import let
from permitscape.llm.columns import (
    unique_column_name,
    sanitize_text,
    with_replaced_columns,
    extract_words,
)

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch(text: Column, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """Build the sketch of a text's lowercased shingles of ``width`` words.

    A text with fewer words is treated as a single shingle. A null or blank text yields an empty
    sketch.
    """
    if k < 2 or width < 1:
        raise ValueError(
            "a sketch needs k of at least 2 and shingles of at least one word"
        )

    def hash_shingles(tokens: Column) -> Column:
        starts = sequence(lit(1), greatest(size(tokens) - (width - 1), lit(1)))
        shingles = transform(
            starts, lambda start: xxhash64(F.slice(tokens, start, width))
        )
        return when(size(tokens) > 0, shingles).otherwise(array())

    return _bottom_k(let(extract_words(lower(text)), hash_shingles), k)


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their sets' union.

    Sketches of text chunks that overlap by ``width - 1`` words merge into that of the full text.
    """
    return _bottom_k(concat(left, right), k)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity as the fraction of the union's sketch found in both sets.

    Two empty sets have a similarity of 1.
    """
    n_shared = size(
        array_intersect(array_intersect(left, right), merge(left, right, k))
    )
    return coalesce(try_divide(n_shared, size(merge(left, right, k))), lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles of ``query`` that also occur in ``reference``.

    Only hashes within the range covered by the ``reference`` sketch can be checked. Returns null
    if there are none, as may happen for a tiny query and a huge reference, and 1 for an empty
    query.
    """
    in_range = F.filter(
        query, lambda value: value <= coalesce(get(reference, k - 1), value)
    )
    containment = try_divide(size(array_intersect(query, reference)), size(in_range))
    return when(size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the set's cardinality from the fraction of the hash range below its k-th hash."""
    range_fraction = get(hashes, k - 1) / 2.0**64 + 0.5
    return coalesce(try_divide(lit(k - 1), range_fraction), size(hashes).cast("double"))


def to_hex(hashes: Column) -> Column:
    """Serialize a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(array_join(transform(hashes, lambda x: lpad(F.hex(x), 16, "0")), ""))


def from_hex(text: Column) -> Column:
    """Parse a sketch serialized by ``to_hex``."""
    hex_hashes = regexp_extract_all(text, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, -10).cast("long"))


def with_sketch(
    docs: DataFrame,
    k: int = SKETCH_SIZE,
    width: int = SHINGLE_WORDS,
    text_col: str = "text",
    sketch_col: str = "sketch",
) -> DataFrame:
    """Add the ``sketch`` of each full text, without a shuffle. Equal texts get equal sketches.

    Null or blank text yields an empty sketch, and no sketch exceeds ``k`` hashes. All rows are
    preserved, including duplicates, as are all columns not named ``sketch_col``.
    """
    return with_replaced_columns(
        docs, **{sketch_col: sketch(sanitize_text(text_col), k, width)}
    )


def merge_sketches(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE, sketch_col: str = "sketch"
) -> DataFrame:
    """Merge the sketches in each group, returning one row per group, including null keys.

    A group's hashes are distributed across all tasks. For k up to Spark's window group limit
    (1,000), each task emits only its k smallest, so groups can be arbitrarily large.
    """
    hash_col = unique_column_name(df, "hash")
    rank_col = unique_column_name(df, "rank")
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last(hash_col))
    return (
        df.select(*keys, explode_outer(sketch_col).alias(hash_col))
        .distinct()
        .withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) <= k)
        .groupBy(*keys)
        .agg(sort_array(collect_list(hash_col)).alias(sketch_col))
    )
