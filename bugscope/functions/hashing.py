"""Repeatable pseudo-random numbers derived from keys, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = float(2**32)


def unit_hash(seed: int, *keys: str | Column) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the key values.

    Unlike ``rand()``, it does not change when data is repartitioned or a task
    is retried, so splits and draws are the same on every run. It is the first
    32 bits of an MD5 digest of 'seed/key/...', which any SQL engine with
    ``md5`` reproduces.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    text = F.concat_ws("/", F.lit(str(int(seed))), *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(_SPAN)
