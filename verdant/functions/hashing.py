"""Reproducible ordering keys built from MD5."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(keys: Sequence[str]) -> Column:
    """Decimal text of a key, composite parts joined by ':'."""
    parts = [F.col(k).cast("string") for k in keys]
    return parts[0] if len(parts) == 1 else F.concat_ws(":", *parts)


def seeded_hash(keys: Sequence[str], seed: int) -> Column:
    """Lower-case hex MD5 of '<seed>:<key>', the shuffle order of a row."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key_text(keys)))
