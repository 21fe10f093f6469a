"""Join helpers for nullable keys, skewed keys and key sets too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.plans.explain import is_broadcastable

# The Bloom filter is capped at 2^22 64-bit words, regardless of the key count. Its false positive
# rate is about 1% at 20 million keys and increases beyond that.
_BLOOM_FILTER_ADDRESS_BITS = 22
_MAX_BROADCAST_ROWS = 500_000


def join_groups(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `groups_df` (one row per key) using null-safe equality, as in `groupBy`.

    Also use this for skewed keys. Spark splits a skewed join only if both sides are shuffled
    for it and nothing downstream reuses that shuffle. A null-safe join hashes its keys differently
    from any grouping, so both conditions hold even directly before or after a `groupBy(*keys)`.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(groups_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a DataFrame of a few fixed-width columns if `row_count` is small.

    This avoids shuffling the other side of a join. Above the limit, Spark picks the join strategy.
    """
    return F.broadcast(narrow_df) if row_count <= _MAX_BROADCAST_ROWS else narrow_df


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that match a distinct key in `keys_df`, joining on all its columns.

    Optimized for large inputs with few matches. If the keys are too large to broadcast, a Bloom
    filter drops most rows map-side before the join, which would otherwise shuffle all of `df`.
    """
    if not is_broadcastable(keys_df):
        df = _apply_bloom_filter(df, keys_df)
    return join_groups(df, keys_df, keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with no match in `keys_df`. Like `semi_join`, shuffles few rows."""
    unshuffled_df, shuffled_df = split_anti_join(df, keys_df)
    return (
        unshuffled_df if shuffled_df is None else unshuffled_df.unionByName(shuffled_df)
    )


def split_anti_join(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the `anti_join` result in two parts: unshuffled rows, and shuffled rows or None."""
    if is_broadcastable(keys_df):
        return join_groups(df, keys_df, keys_df.columns, "left_anti"), None
    false_positives_df = join_groups(
        _apply_bloom_filter(df, keys_df), keys_df, keys_df.columns, "left_anti"
    )
    return _apply_bloom_filter(df, keys_df, "left_anti"), false_positives_df


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep all matches plus some false positives. Each key hashes to three bits of one word."""
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = f"shiftrightunsigned({key_hash}, {64 - _BLOOM_FILTER_ADDRESS_BITS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    has_all_bits = F.expr(f"{word_index} = _word AND (_bits | {mask}) = _bits")
    return df.join(F.broadcast(bloom_df), has_all_bits, how)
