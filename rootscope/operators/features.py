"""Lagged window features per series.

For each frame (a, b) in (1024,512), (512,256), ..., (2,1) and each row, the mean and sample
standard deviation of the rows a back to b back inclusive (b + 1 rows, never the current row),
using the rows that exist: an empty frame gives 0 for both, a one-row frame stddev 0.

Spark sorts each series by time; the rows are then numbered and the frames computed with numpy, one
Arrow batch after another, each with the 1,024 values before it. (Count, mean, M2) statistics of blocks
of 2, 4, ..., 512 rows are built by merging blocks with lags of themselves (Chan, Golub and LeVeque's
pairwise update, which stays accurate for large counters where running sums of squares would cancel).
A frame (2b, b) is the b-row block ending b rows back merged with the single row 2b back, so each row
costs O(log 1024).

Long series are cut into chunks so no series has to fit in one task. Row counts per
(series, time bucket) decide chunk boundaries; each chunk also receives, as context, whole
buckets reaching at least 1,024 rows back, and context rows are dropped after the windows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rootscope.functions.joins import broadcast_if_small
from rootscope.session import cut_lineage

# The frame statistics run in Python workers. Pickling this module's functions by value ships them with
# the job, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FRAMES = [(1024, 512), (512, 256), (256, 128), (128, 64), (64, 32), (32, 16), (16, 8),
          (8, 4), (4, 2), (2, 1)]
LOOKBACK = 1024
SERIES = ["measurement", "field", "series_key"]
DEFAULT_CHUNK_ROWS = 250_000
DEFAULT_BUCKET_SECONDS = 60


def feature_names(prefix: str = "value") -> list[str]:
    """The 20 feature columns in their fixed order: stddev then mean, longest frame first."""
    names = []
    for a, b in FRAMES:
        names += [f"{prefix}_{a}_{b}_stddev", f"{prefix}_{a}_{b}_mean"]
    return names


def _merge(a, b):
    """Combine (count, mean, M2) of two disjoint row sets, for many rows at once."""
    (n1, m1, q1), (n2, m2, q2) = a, b
    n = n1 + n2
    share = np.divide(n2, n, out=np.zeros(len(n)), where=n > 0)
    delta = m2 - m1
    return n, m1 + delta * share, q1 + q2 + delta * delta * n1 * share


def frame_stats(values: np.ndarray, present: np.ndarray, earlier: np.ndarray) -> list[np.ndarray]:
    """The 20 frame statistics of each row, in the order of feature_names.

    values: rows in series and time order; those not present are skipped. earlier: how many rows of its series
    come before each row. A row's frames are right if the 1,024 rows before it are among values.
    """
    def back(stats, offset):
        """Statistics of the blocks that end offset rows earlier; an absent block is empty."""
        within = earlier[offset:] >= offset
        out = []
        for x in stats:
            moved = np.zeros(len(x))
            moved[offset:] = np.where(within, x[:len(within)], 0.0)
            out.append(moved)
        return out

    one = [present.astype(float), np.where(present, values, 0.0), np.zeros(len(values))]
    with np.errstate(all="ignore"):
        blocks = {1: one}
        for size in (1, 4, 16, 64):
            small = blocks[size]
            blocks[2 * size] = _merge(small, back(small, size))
            blocks[4 * size] = _merge(blocks[2 * size], _merge(back(small, 2 * size), back(small, 3 * size)))
        out = []
        for a, b in FRAMES:
            block = back(blocks[b], b) if b < 512 else _merge(back(blocks[256], 512), back(blocks[256], 768))
            n, mean, q = _merge(block, back(one, a))
            out += [np.where(n > 1, np.sqrt(np.maximum(q, 0.0) / np.maximum(n - 1, 1)), 0.0), np.where(n > 0, mean, 0.0)]
    return out


def group_starts(keys: Sequence[pa.Array]) -> np.ndarray:
    """For each row but the first, whether any of its keys differs from the row before; nulls are equal."""
    starts = np.zeros(max(len(keys[0]) - 1, 0), dtype=bool)
    for key in keys:
        differs = pc.fill_null(pc.not_equal(key[1:], key[:-1]), False).to_numpy(zero_copy_only=False)
        null = key.is_null().to_numpy(zero_copy_only=False)
        starts |= differs | (null[1:] != null[:-1])
    return starts


def lag_band_stats(df: DataFrame, partition_cols: Sequence[str], order_col: str, x: str, prefix: str,
                   clustered: bool = False, change: bool = False) -> DataFrame:
    """Add the 20 frame statistics of column x (nulls are skipped) and history_rows.

    history_rows is the number of earlier rows in the partition, at most 1,024. clustered says that rows with
    equal partition_cols already lie together. With change, the statistics are those of a new column change,
    the relative change of x from the row before; it is null first and after a 0.

    Rows only pass by in their order, so a long series needs no more memory than a short one.
    """
    keys = list(partition_cols)
    rows = (df if clustered else df.repartition(*keys)).sortWithinPartitions(*keys, order_col)
    added = [T.StructField("change", T.DoubleType())] * change + [T.StructField("history_rows", T.IntegerType())]
    added += [T.StructField(c, T.DoubleType()) for c in feature_names(prefix)]

    def stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros(0), np.zeros(0, dtype=bool), np.zeros(0, dtype="int64")
        last_keys, last_value = None, np.zeros(1)
        for batch in batches:
            size = batch.num_rows
            if not size:
                continue
            new_keys = [batch.column(k) for k in keys]
            joined = [pa.concat_arrays([k[:1] if last_keys is None else last_keys[i], k]) for i, k in enumerate(new_keys)]
            starts, last_keys = group_starts(joined), [k[-1:] for k in new_keys]
            # The row's place in its group: rows since the group's start here, or more if it began in an earlier batch.
            place, before = np.arange(size), last[2][-1] + 1 if len(last[2]) else 0
            start = np.maximum.accumulate(np.where(starts, place, -before))
            place = place - start
            values = batch.column(x).to_numpy(zero_copy_only=False).astype(float)
            present = batch.column(x).is_valid().to_numpy(zero_copy_only=False)
            new = []
            if change:
                previous = np.concatenate([last_value, values[:-1]])
                last_value = values[-1:]
                present = present & (place > 0) & (previous != 0) & ~np.isnan(previous)
                with np.errstate(all="ignore"):
                    values = (values - previous) / previous
                new.append(pa.array(values, mask=~present))
            last = [np.concatenate([old[-LOOKBACK:], now]) for old, now in zip(last, (values, present, place))]
            new += [pa.array(np.minimum(place, LOOKBACK).astype("int32")), *[pa.array(c[-size:]) for c in frame_stats(*last)]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *[f.name for f in added]])

    return rows.mapInArrow(stats, T.StructType([*rows.schema.fields, *added]))


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def chunk_map(rows: DataFrame, series_cols: Sequence[str], chunk_rows: int,
              bucket_seconds: int, lookback: int = LOOKBACK) -> DataFrame | None:
    """(series, bucket) → (chunk, is_context) for series longer than chunk_rows, or None without any.

    A bucket belongs to its own chunk and is context for each later chunk that starts fewer
    than lookback rows after the bucket's end.
    """
    series_cols = list(series_cols)
    totals = rows.groupBy(*series_cols).agg(F.count(F.lit(1)).alias("_total"))
    long = cut_lineage(totals.where(F.col("_total") > F.lit(chunk_rows)).select(*series_cols))
    if long.isEmpty():
        return None
    counts = (rows.join(broadcast_if_small(long), series_cols, "left_semi")
                  .select(*series_cols, _bucket(F.col("ts"), bucket_seconds).alias("bucket"))
                  .groupBy(*series_cols, "bucket").count())
    wo = Window.partitionBy(*series_cols).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    counts = cut_lineage(counts.withColumn("_after", F.sum("count").over(wo))
                               .withColumn("_before", F.col("_after") - F.col("count"))
                               .withColumn("chunk", F.floor(F.col("_before") / F.lit(chunk_rows)).cast("long")))
    starts = counts.groupBy(*series_cols, "chunk").agg(F.min("_before").alias("_start"))
    own = counts.select(*series_cols, "bucket", "chunk", F.lit(False).alias("is_context"))
    last_candidate = F.floor((F.col("_after") + F.lit(lookback - 1)) / F.lit(chunk_rows)).cast("long")
    ctx = counts.select(
        *series_cols, "bucket", "_after",
        F.explode(F.sequence(F.col("chunk") + 1,
                             F.greatest(F.col("chunk") + 1, last_candidate))).alias("chunk"))
    ctx = (ctx.join(starts, [*series_cols, "chunk"], "inner")
              .where(F.col("_start") < F.col("_after") + F.lit(lookback))
              .select(*series_cols, "bucket", "chunk", F.lit(True).alias("is_context")))
    return own.unionByName(ctx)


def assign_chunks(rows: DataFrame, series_cols: Sequence[str], chunk_rows: int,
                  bucket_seconds: int, lookback: int = LOOKBACK) -> DataFrame:
    """Add chunk and is_context; rows of context buckets are repeated into later chunks."""
    series_cols = list(series_cols)
    mapping = chunk_map(rows, series_cols, chunk_rows, bucket_seconds, lookback)
    if mapping is None:
        return rows.withColumn("chunk", F.lit(0).cast("long")) \
                   .withColumn("is_context", F.lit(False))
    mapping = broadcast_if_small(cut_lineage(mapping))
    keyed = rows.withColumn("bucket", _bucket(F.col("ts"), bucket_seconds))
    joined = keyed.join(mapping, [*series_cols, "bucket"], "left")
    return (joined.withColumn("chunk", F.coalesce(F.col("chunk"), F.lit(0).cast("long")))
                  .withColumn("is_context", F.coalesce(F.col("is_context"), F.lit(False)))
                  .drop("bucket"))


def windowed_features(rows: DataFrame, series_cols: Sequence[str], x: str, prefix: str,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS, in_order: bool = False) -> DataFrame:
    """Frame statistics of x for every row, computed per (series, chunk).

    in_order puts neighbouring series into the same partitions, so that the wide result can be stored by
    measurement without another shuffle.
    """
    chunked = assign_chunks(rows, series_cols, chunk_rows, bucket_seconds)
    if in_order:
        chunked = chunked.repartitionByRange(*series_cols, "chunk")
    stats = lag_band_stats(chunked, [*series_cols, "chunk"], "ts", x, prefix, clustered=in_order)
    return stats.where(~F.col("is_context")).drop("chunk", "is_context")


FEATURE_COLUMNS = (["measurement", "field", "series_key", "tags", "ts", "value", "history_rows"]
                   + feature_names("value"))


def backfill_features(points: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The 20 lagged features for every normalized point, over the whole history."""
    base = points.select("measurement", "field", "series_key", "tags", "ts", "value")
    feats = windowed_features(base, SERIES, "value", "value", chunk_rows, bucket_seconds)
    return feats.select(*FEATURE_COLUMNS)


CHANGE_COLUMNS = (["measurement", "field", "series_key", "ts", "value", "change"]
                  + feature_names("change"))


def change_features(points: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Relative change per point and the 20 frame statistics over the non-null changes.

    A change needs one earlier row, so chunks get one row of context more than for the values' statistics.
    """
    base = points.select("measurement", "field", "series_key", "ts", "value")
    chunked = assign_chunks(base, SERIES, chunk_rows, bucket_seconds, lookback=LOOKBACK + 1)
    stats = lag_band_stats(chunked, [*SERIES, "chunk"], "ts", "value", "change", change=True)
    return stats.where(~F.col("is_context")).select(*CHANGE_COLUMNS)


def _frame_sql(x: str, prefix: str, partition: str) -> str:
    over = f"PARTITION BY {partition} ORDER BY ts"
    parts = []
    for a, b in FRAMES:
        frame = f"ROWS BETWEEN {a} PRECEDING AND {b} PRECEDING"
        parts.append(f"coalesce(stddev_samp({x}) OVER ({over} {frame}), 0) AS {prefix}_{a}_{b}_stddev")
        parts.append(f"coalesce(avg({x}) OVER ({over} {frame}), 0) AS {prefix}_{a}_{b}_mean")
    return ",\n  ".join(parts)


# Reference SQL (DuckDB) for the lagged features over a `normalized_points` relation; the
# plain sliding frames state the definition directly.
BACKFILL_FEATURES_SQL = f"""
SELECT measurement, field, series_key, tags, ts, value,
  CAST(least(row_number() OVER (PARTITION BY measurement, field, series_key ORDER BY ts) - 1,
             1024) AS INTEGER) AS history_rows,
  {_frame_sql('value', 'value', 'measurement, field, series_key')}
FROM normalized_points
"""

# Reference SQL (DuckDB) for relative changes and their frame statistics.
CHANGE_FEATURES_SQL = f"""
SELECT measurement, field, series_key, ts, value, change,
  {_frame_sql('change', 'change', 'measurement, field, series_key')}
FROM (
  SELECT measurement, field, series_key, ts, value,
    CASE WHEN lag(value) OVER (PARTITION BY measurement, field, series_key ORDER BY ts) <> 0
         THEN (value - lag(value) OVER (PARTITION BY measurement, field, series_key ORDER BY ts))
              / lag(value) OVER (PARTITION BY measurement, field, series_key ORDER BY ts)
    END AS change
  FROM normalized_points
) changed
"""
