"""Dropping repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def drop_repeated(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key (nulls compare equal); any copy of a repeated key is kept.

    This is one scan and one shuffle on the key. Columns that no later step uses are left out of both,
    and copies within a task are dropped before the shuffle.
    """
    return df.dropDuplicates(list(keys))
