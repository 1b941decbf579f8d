"""Ordered per-key computations that stay parallel when one key is huge.

A plain ``Window.partitionBy(sensor).orderBy(time)`` sends every row of a
sensor to one task; with one sensor holding a large share of all messages
that task becomes the whole job. The helpers here split each key's sequence
into buckets of its ordering value (for example one hour of event time), run
the window per ``(key, bucket)``, and then repair the bucket edges with small
per-bucket tables (one row per key and bucket), so results are exactly those
of the single ordered pass while no task holds more than one bucket of one key.
Bucket widths can be one number for all keys or per key (``bucket_widths``),
so only a hot key gets narrow buckets and quiet keys keep few, wide ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.workspace import checkpoint_root


def _bucket_of(order: Column, width: int | Column) -> Column:
    width = F.lit(width) if isinstance(width, int) else width
    return F.floor(order / width).cast("long")


@dataclass(frozen=True)
class BucketWidths:
    """Bucket widths per key: ``base`` for most keys, narrower for the keys in ``narrowed``.

    ``narrowed`` has the key columns and ``_width``; it lists only keys whose
    busiest base-width bucket is over the row limit, so it stays small.
    """

    base: int
    narrowed: DataFrame


def _with_bucket(df: DataFrame, keys: list[str], order_value: Column, width: int | BucketWidths) -> DataFrame:
    if isinstance(width, int):
        return df.withColumn("_bucket", _bucket_of(order_value, width))
    # Only keys over the row limit are listed: at most rows / limit of them.
    joined = df.join(F.broadcast(width.narrowed), keys, "left")
    bucket = _bucket_of(order_value, F.coalesce(F.col("_width"), F.lit(width.base)))
    return joined.withColumn("_bucket", bucket).drop("_width")


# Rows one (key, bucket) window task should hold at most: a few hundred MB.
DEFAULT_BUCKET_ROWS = 2_000_000


def bucket_width(
    df: DataFrame,
    keys: Sequence[str],
    order_value: Column,
    base_width: int,
    max_rows: int = DEFAULT_BUCKET_ROWS,
) -> int:
    """A bucket width at which no (key, bucket) should exceed ``max_rows`` rows.

    Counts rows per key and ``base_width`` bucket (one aggregation, combined
    map-side, whose result has one small row per bucket) and, when the
    fullest bucket is over the limit, narrows the width in proportion. A
    sensor sending a third of all messages thus gets buckets of seconds
    instead of hours, while quiet data keeps the base width.
    """
    counts = df.groupBy(*keys, _bucket_of(order_value, base_width).alias("_bucket")).count()
    fullest = counts.agg(F.max("count")).first()[0] or 0
    if fullest <= max_rows:
        return base_width
    return max(1, base_width * max_rows // fullest)


def bucket_widths(
    df: DataFrame,
    keys: Sequence[str],
    order_value: Column,
    base_width: int,
    max_rows: int = DEFAULT_BUCKET_ROWS,
    key_columns: Sequence[Column] | None = None,
) -> BucketWidths:
    """Per-key bucket widths: narrower only for keys whose busiest bucket is too full.

    Like ``bucket_width`` but per key, so a hot sensor gets buckets of seconds
    while every other sensor keeps the base width (and its small per-bucket
    tables stay small). ``key_columns`` computes the keys from ``df`` when it
    is not yet in their final form (for example key bytes as text).
    """
    keyed = df.select(*(key_columns or [F.col(k) for k in keys]), order_value.alias("_order"))
    counts = keyed.groupBy(*keys, _bucket_of(F.col("_order"), base_width).alias("_bucket")).count()
    fullest = counts.groupBy(*keys).agg(F.max("count").alias("_fullest")).where(F.col("_fullest") > max_rows)
    narrowed = fullest.select(
        *keys,
        F.greatest(F.lit(1), F.floor(F.lit(base_width) * max_rows / F.col("_fullest"))).cast("long").alias("_width"),
    )
    return BucketWidths(base_width, narrowed)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    order_value: Column,
    width: int | BucketWidths,
    out: str = "previous",
) -> DataFrame:
    """Add ``out``: the value of ``order`` on the previous row of the same key.

    ``order_value`` is a numeric expression increasing with ``order`` (epoch
    micros of a time, or an offset) used to form buckets ``width`` wide. Rows
    tied on ``order`` are consecutive: the first of them sees the previous
    distinct value, the others see the tied value itself.
    """
    keys = list(keys)
    b = _with_bucket(df, keys, order_value, width)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order)
    b = b.withColumn("_prev_in_bucket", F.lag(order).over(in_bucket))
    # Per (key, bucket): the last value, and the last value of the previous
    # non-empty bucket of the same key.
    edges = b.groupBy(*keys, "_bucket").agg(F.max(order).alias("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    edges = edges.select(*keys, "_bucket", F.lag("_last").over(by_bucket).alias("_prev_bucket_last"))
    joined = b.join(edges, [*keys, "_bucket"])
    return joined.withColumn(out, F.coalesce("_prev_in_bucket", "_prev_bucket_last")).drop(
        "_bucket", "_prev_in_bucket", "_prev_bucket_last"
    )


def carry_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    order_value: Column,
    width: int | BucketWidths,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the greatest non-NULL ``value`` on rows up to this one.

    ``value`` must not decrease along ``order`` where it is set (for example
    the start time of the session a row opens), so the greatest value seen so
    far is the latest one. Rows tied on ``order`` all see each other.
    """
    keys = list(keys)
    b = _with_bucket(df, keys, order_value, width)
    upto = Window.partitionBy(*keys, "_bucket").orderBy(order).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    b = b.withColumn("_in_bucket", F.max(value).over(upto))
    edges = b.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bucket_max"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select(*keys, "_bucket", F.max("_bucket_max").over(before).alias("_carried"))
    joined = b.join(edges, [*keys, "_bucket"])
    return joined.withColumn(out, F.coalesce("_in_bucket", "_carried")).drop(
        "_bucket", "_in_bucket", "_carried"
    )


def rolling_mean(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    order_value: Column,
    width: int | BucketWidths,
    value: str,
    rows: int,
) -> DataFrame:
    """Mean of ``value`` over each row and the ``rows - 1`` rows before it.

    Adds ``rolling_<value>`` and ``window_rows``. Rows are ordered per key by
    ``order`` (which must be unique within a key). The window runs per
    ``(key, bucket)``; each bucket borrows the last ``rows - 1`` rows of the
    key that precede it, found exactly through a small table of bucket tails.
    """
    keys, order = list(keys), list(order)
    lookback = rows - 1
    b = _with_bucket(df, keys, order_value, width)

    # The last `lookback` rows of every bucket: any row among the `lookback`
    # rows before a bucket is among the tail of its own bucket.
    newest_first = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c).desc() for c in order])
    tails = b.withColumn("_back", F.row_number().over(newest_first)).where(F.col("_back") <= lookback)
    tail_order = Window.partitionBy(*keys).orderBy("_bucket", *order)
    tails = tails.withColumn("_seq", F.row_number().over(tail_order))

    # For each bucket, how many tail rows come before it; it borrows the
    # tail rows numbered (before - lookback, before].
    sizes = tails.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_before"))
    wanted = sizes.where(F.col("_before") > 0).select(
        *keys,
        "_bucket",
        F.explode(
            F.sequence(F.greatest(F.col("_before") - lookback + 1, F.lit(1)), F.col("_before"))
        ).alias("_seq"),
    )
    borrowed = (
        tails.drop("_bucket", "_back")
        .join(wanted, [*keys, "_seq"])
        .drop("_seq")
        .withColumn("_borrowed", F.lit(True))
    )
    own = b.withColumn("_borrowed", F.lit(False))
    both = own.unionByName(borrowed)
    frame = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(-lookback, Window.currentRow)
    return (
        both.withColumn(f"rolling_{value}", F.avg(value).over(frame))
        .withColumn("window_rows", F.count(F.lit(1)).over(frame).cast("int"))
        .where(~F.col("_borrowed"))
        .drop("_bucket", "_borrowed")
    )


# Rows folded per vectorized step; (1 - alpha)^-64 stays far from overflow.
_EWMA_CHUNK = 64


def _local_ewma(alpha: float, keys: list[str], value: str):
    """Per-partition pass: EWMA of each (key, bucket) run as if it began there.

    Partitions arrive sorted by key, bucket and order; a run may span Arrow
    batches, so the last value and position of the current run are carried
    from one batch to the next. Everything the executors run is defined in
    here, so it ships by value with the task.
    """
    import numpy as np
    import pandas as pd

    group_cols = [*keys, "_bucket"]
    chunk_rows = _EWMA_CHUNK
    d = 1.0 - alpha

    def fold(x, start):
        """EWMA of ``x`` continuing from ``start`` (None: ``x[0]`` starts it).

        Vectorized in chunks: e_k = d^(k+1) * prev + alpha * d^k * cumsum(x_i * d^-i).
        """
        out = np.empty(len(x), dtype="float64")
        prev = x[0] if start is None else start
        for lo in range(0, len(x), chunk_rows):
            chunk = x[lo : lo + chunk_rows]
            k = np.arange(len(chunk), dtype="float64")
            scale = np.power(d, k)
            values = np.power(d, k + 1.0) * prev + alpha * scale * np.cumsum(chunk / scale)
            out[lo : lo + len(chunk)] = values
            prev = values[-1]
        return out

    def run(batches):
        current, last, position = None, None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            xs = pdf[value].to_numpy(dtype="float64")
            groups = list(pdf[group_cols].itertuples(index=False, name=None))
            starts = [i for i in range(len(groups)) if i == 0 or groups[i] != groups[i - 1]]
            local = np.empty(len(xs), dtype="float64")
            pos = np.empty(len(xs), dtype="int64")
            for j, lo in enumerate(starts):
                hi = starts[j + 1] if j + 1 < len(starts) else len(xs)
                if groups[lo] != current:
                    current, last, position = groups[lo], None, 0
                local[lo:hi] = fold(xs[lo:hi], last)
                pos[lo:hi] = np.arange(position + 1, position + 1 + hi - lo)
                last, position = local[hi - 1], position + hi - lo
            yield pdf.assign(_local=pd.Series(local, index=pdf.index), _k=pd.Series(pos, index=pdf.index))

    return run


def ewma(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    order_value: Column,
    width: int | BucketWidths,
    value: str,
    alpha: float,
) -> DataFrame:
    """Exponentially weighted moving average of ``value`` per key, in ``order``.

    The first row of a key takes its own value; each later row takes
    ``alpha * value + (1 - alpha) * previous``. Each ``(key, bucket)`` run is
    folded in one streaming pass over sorted partitions (Arrow batches, memory
    independent of run length), assuming it starts fresh. Because the
    recurrence is linear, the true value differs from that local one by
    ``(1 - alpha)^k * (E_prev - x_first)``, where ``E_prev`` is the true value
    at the end of the previous bucket; those carries are chained over a small
    table with one row per (key, bucket).
    """
    keys, order = list(keys), list(order)
    decay = 1.0 - alpha
    b = _with_bucket(df, keys, order_value, width)
    schema = b.schema.add("_local", "double").add("_k", "long")
    ordered = b.repartition(*keys, "_bucket").sortWithinPartitions(*keys, "_bucket", *order)
    # The local pass feeds both the per-run summary and the final rows; a
    # checkpoint runs the Python fold once.
    checkpoint_root(df.sparkSession)
    local = ordered.mapInPandas(_local_ewma(alpha, keys, value), schema).checkpoint()

    runs = local.groupBy(*keys, "_bucket").agg(
        F.max("_k").alias("_n"),
        F.max_by("_local", "_k").alias("_end"),
        F.min_by(value, "_k").alias("_first"),
    )

    def chain(pdf):
        pdf = pdf.sort_values("_bucket")
        ends, prev = [], None
        for n, end, first in zip(pdf["_n"], pdf["_end"], pdf["_first"]):
            ends.append(prev)
            prev = end if prev is None else end + decay ** n * (prev - first)
        return pdf.assign(_prev_end=ends)[[*keys, "_bucket", "_prev_end"]]

    carry_schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in b.schema.fields if f.name in keys]
        + ["_bucket bigint", "_prev_end double"]
    )
    carries = runs.groupBy(*keys).applyInPandas(chain, carry_schema)
    fixed = local.join(carries, [*keys, "_bucket"]).join(
        runs.select(*keys, "_bucket", "_first"), [*keys, "_bucket"]
    )
    correction = F.pow(F.lit(decay), F.col("_k")) * (F.col("_prev_end") - F.col("_first"))
    return fixed.withColumn(
        f"ewma", F.when(F.col("_prev_end").isNull(), F.col("_local")).otherwise(F.col("_local") + correction)
    ).drop("_bucket", "_local", "_k", "_prev_end", "_first")
