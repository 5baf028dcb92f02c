"""Seeded, partition-independent uniform numbers from row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = float(2 ** 32)


def seeded_uniform(key: Column | str, salt: str) -> Column:
    """u in [0, 1) from the first 8 hex digits of md5(salt + ':' + key).

    The value depends only on the key and the salt, never on partitioning or
    row order, so splits and folds are repeatable on any cluster.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)
