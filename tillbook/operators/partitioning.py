"""Join and partitioning strategies for cases where the optimizer's size estimates are insufficient."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillbook.functions.sql import comma_join, aliased_columns

SMALL_INPUT_BYTES = 8 * 1024 * 1024
BUSY_BYTES_PER_CORE = 16 * 1024 * 1024
FILTER_WORDS = 1 << 19


def input_bytes(frame: DataFrame) -> int:
    """Return the total size of a DataFrame's source files. A source of unknown size counts as very large."""
    sources = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).computeStats().sizeInBytes())
        for index in range(sources.size())
    )


def is_small(*frames: DataFrame) -> bool:
    """Return whether the DataFrames' combined source files are small enough to broadcast."""
    return sum(map(input_bytes, frames)) <= SMALL_INPUT_BYTES


def broadcast_if_small(frame: DataFrame, *bounded_by: DataFrame) -> DataFrame:
    """Broadcast ``frame`` if the tables that bound its size are small; otherwise fall back to a shuffle.

    The optimizer estimates a join's size as the product of its inputs, so it never plans to broadcast the result.
    """
    return broadcast(frame) if is_small(*bounded_by) else frame


def select_join_keys(frame: DataFrame, *key: str) -> DataFrame:
    """Select the keys for a semi or anti join, deduplicating large inputs to avoid skew."""
    return frame.select(*key) if is_small(frame) else frame.select(*key).distinct()


def semi_join(frame: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join on the columns of ``keys``, shuffling only candidate rows. Key types must match on both sides."""
    if is_small(keys):
        return frame.join(broadcast(keys), keys.columns, "left_semi")
    return _join_bloom_filter(frame, keys, "left_semi").join(
        keys, keys.columns, "left_semi"
    )


def anti_join(frame: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join`` drops. For large ``keys``, read ``frame`` twice to avoid a full shuffle."""
    if is_small(keys):
        return frame.join(broadcast(keys), keys.columns, "left_anti")
    false_positives = _join_bloom_filter(frame, keys, "left_semi").join(
        keys, keys.columns, "left_anti"
    )
    return false_positives.unionByName(_join_bloom_filter(frame, keys, "left_anti"))


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition across all cores if the source files are too small for full parallelism.

    Use this before expensive per-row work. Large inputs keep their existing partitioning.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame
        if input_bytes(frame) >= num_cores * BUSY_BYTES_PER_CORE
        else frame.repartition(num_cores)
    )


def _join_bloom_filter(frame: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join to a Bloom filter of the keys. Its size is fixed, so more keys only raise the false positive rate."""
    key_hash = f"xxhash64({comma_join(keys.columns)})"
    word_index = f"pmod({key_hash}, {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (46, 52, 58)
    )
    bloom_filter = keys.groupBy(*aliased_columns(filter_word=word_index)).agg(
        *aliased_columns(filter_bits=f"bit_or({bitmask})")
    )
    return frame.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = filter_word AND (~filter_bits & ({bitmask})) = 0"),
        how,
    )
