"""Joining per-key statistics back onto detail rows without a skewed shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-key tables up to this many rows are broadcast; a few million short rows
# stay well within executor memory.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Beyond that, each key's detail rows are spread over this many salted tasks.
DEFAULT_SALTS = 16


def join_per_key(
    detail: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join a per-key aggregate onto detail rows.

    When the aggregate has at most ``max_broadcast_rows`` rows (counted, not
    estimated) it is broadcast, so the detail side is never shuffled by key
    and a hot key cannot pile up in one task. Beyond that size the join is a
    salted shuffle join: every detail row gets a salt from a hash of its
    columns, every aggregate row is repeated once per salt, and the join runs
    on key and salt, so one key's rows spread over ``salts`` tasks.
    """
    keys = list(keys)
    per_key = per_key.persist()
    if per_key.count() <= max_broadcast_rows:
        return detail.join(F.broadcast(per_key), keys, how)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in detail.columns]), F.lit(salts)).alias("_salt")
    salted_detail = detail.select("*", salt)
    repeated = per_key.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).alias("_salt"))
    return salted_detail.join(repeated, [*keys, "_salt"], how).drop("_salt")
