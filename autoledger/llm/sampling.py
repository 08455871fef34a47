"""Repeatable bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """Fold of a row: CRC-32 of its key's text, modulo ``folds``; a null key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def about(df: DataFrame, key: str, bound: int, seed: int = 7) -> DataFrame:
    """About ``bound`` rows picked by a hash of ``key``; all rows if there are no more than that.

    A lost executor recomputes the same sample, as no random state is involved.
    """
    total = df.count()
    if total <= bound:
        return df
    share = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 40)) / float(1 << 40)
    return df.where(share < bound / total)
