"""A portable, seeded hash used for reproducible ordering and sampling.

h(x) is the first 15 hex digits of MD5 of the UTF-8 text '<seed>:' followed by x, read as
a base-16 integer. It depends only on the value, never on partitioning or row order, and
any engine with MD5 can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 16**15


def seeded_hash(value: Column | str, seed: int = 0) -> Column:
    """h(value) as BIGINT in [0, 16^15)."""
    text = F.col(value) if isinstance(value, str) else value
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
