"""Deduplication and upsert helpers for rows that share a key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

Keep = Literal["first", "last"]


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: Keep = "last"
) -> DataFrame:
    """Return the first or last row for each key according to ``order``.

    Uses an aggregate rather than a window, so hot keys are reduced before the shuffle.
    """
    other_cols = [column for column in df.columns if column not in (*keys, *order)]
    agg_func = F.max if keep == "last" else F.min
    deduped_df = df.groupBy(*keys).agg(
        agg_func(struct(*order, *other_cols)).alias("_winner")
    )
    return deduped_df.select(*keys, "_winner.*").select(*df.columns)


def get_rows_to_upsert(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Keep = "last",
) -> DataFrame:
    """Return the deduplicated incoming rows that are new or supersede the stored row.

    ``is_new`` flags keys that are not stored yet. Upserting these rows produces the same table
    regardless of how the input is ordered or batched.
    """
    rank = struct(*order)
    stored_rank = col("_stored_rank")
    supersedes_stored = rank > stored_rank if keep == "last" else rank < stored_rank
    return (
        deduplicate_by_key(incoming_df, keys, order, keep)
        .join(
            stored_df.select(*keys, rank.alias("_stored_rank")).hint("merge"),
            list(keys),
            "left",
        )
        .where(stored_rank.isNull() | supersedes_stored)
        .select(*incoming_df.columns, stored_rank.isNull().alias("is_new"))
    )


def filter_new_rows(
    df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key isn't stored. Both sides may be large, so neither is broadcast."""
    return df.join(stored_df.select(*keys).hint("merge"), list(keys), "left_anti")


def with_duplicate_flag(
    df: DataFrame, content_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Add ``is_copy``, true if a row with smaller ``id_cols`` has the same ``content_cols``.

    Nulls compare as equal. The flag is joined back on the unique ID rather than the content, to
    avoid skew from heavily duplicated rows.
    """
    originals_df = df.groupBy(*content_cols).agg(
        F.min(struct(*id_cols)).alias("_original")
    )
    originals_df = originals_df.select("_original.*", lit(False).alias("is_copy"))
    return df.join(originals_df.hint("merge"), list(id_cols), "left").fillna(
        {"is_copy": True}
    )
