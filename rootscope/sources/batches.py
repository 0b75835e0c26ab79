"""A points table that takes small batches without rewriting old rows.

A batch holds what arrived in one UTC hour. Its raw points are appended to table_root/batches and nothing
else is touched. Readers combine these rows with the folded points below; only points that a waiting
batch touches are worked out anew. Folding writes one row per point, for the days that waiting batches
touch, into a new folder under table_root/folded. A day's newest finished folder counts, so a stopped fold
leaves the table as it was, and is run again.

Each point keeps its raw points' values, from which later batches tell what they changed. One writer per
table is assumed, and an hour must have arrived whole before it is folded: rows that come for it later count
as a replay. Folders that newer ones replace are left for the table's owner to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rootscope.functions.joins import broadcast_if_small
from rootscope.operators.ingest import NORMALIZED_POINTS_SQL, SERIES, quarantine, series_rows
from rootscope.session import scratch_path
from rootscope.sources.points import latest_copy
from rootscope.sources.sinks import _fs, with_date
from rootscope.sources.tables import read_table

KEY = [*SERIES, "ts"]
CHANGE_COLUMNS = ["measurement", "field", "series_key", "tags", "ts", "value", "n_points", "first_batch",
                  "last_batch", "n_changes"]
_TAG_SET = "array<struct<key: string, value: string>>"
BATCHES_TABLE = ("measurement string, field string, series_key string, tags string, ts timestamp, "
                 f"tag_set {_TAG_SET}, value double, ingested_at timestamp, batch timestamp, hour string")
FOLDED_TABLE = ("measurement string, field string, series_key string, tags string, ts timestamp, value double, "
                "n_points long, first_batch timestamp, last_batch timestamp, n_changes long, "
                f"raw array<struct<tag_set: {_TAG_SET}, value: double>>, date date")


def append_batches(points: DataFrame, catalog: DataFrame, table_root: str) -> None:
    """Store newly arrived raw rows, and put rows with a null or NaN value into table_root/quarantine.

    Rows may span several hours. Storing them again changes nothing that readers see.
    """
    batch = F.date_trunc("hour", "ingested_at")
    rows = (series_rows(points, catalog).groupBy(*KEY, "tag_set", batch.alias("batch"))
            .agg(F.first("tags").alias("tags"), latest_copy().alias("value"), F.max("ingested_at").alias("ingested_at"))
            .withColumn("hour", F.date_format("batch", "yyyy-MM-dd-HH")))
    rows.hint("rebalance", "hour").write.mode("append").partitionBy("hour").parquet(f"{table_root}/batches")
    quarantine(points, catalog).write.mode("append").parquet(f"{table_root}/quarantine")


def quarantined_rows(spark: SparkSession, table_root: str) -> DataFrame:
    """The different rejected rows, however often their batches were stored."""
    return spark.read.parquet(f"{table_root}/quarantine").distinct()


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    fs, path = _fs(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def _value(folder: str) -> str:
    """The partition value that a folder is named for."""
    return folder.rsplit("=", 1)[1]


def _finished_folds(spark: SparkSession, table_root: str) -> list[str]:
    return [marker.rsplit("/", 1)[0] for marker in _folders(spark, f"{table_root}/folded/fold=*/_SUCCESS")]


def _folded(spark: SparkSession, table_root: str, days: list[str] | None = None) -> DataFrame:
    """The folded points, of some days (as text) or of all: each day as its newest finished fold left it."""
    newest = {_value(day): day for fold in _finished_folds(spark, table_root) for day in _folders(spark, f"{fold}/date=*")}
    paths = [path for day, path in newest.items() if days is None or day in days]
    if not paths:
        return spark.createDataFrame([], FOLDED_TABLE)
    stored = spark.read.schema(FOLDED_TABLE).option("basePath", f"{table_root}/folded").parquet(*paths)
    return stored.drop("fold")


def _waiting(spark: SparkSession, table_root: str) -> tuple[DataFrame, str | None]:
    """Rows of the batches that are not folded yet, and the last of their hours (None without any)."""
    folds = _finished_folds(spark, table_root)
    folded_to = _value(folds[-1])[:len("yyyy-MM-dd-HH")] if folds else ""
    hours = [hour for hour in map(_value, _folders(spark, f"{table_root}/batches/hour=*")) if hour > folded_to]
    if not hours:
        return spark.createDataFrame([], BATCHES_TABLE), None
    rows = spark.read.schema(BATCHES_TABLE).parquet(f"{table_root}/batches")
    return rows.where(F.col("hour") > folded_to), hours[-1]


def _with_batches(folded: DataFrame, waiting: DataFrame) -> DataFrame:
    """Folded points with the waiting batches applied; points that these do not touch pass as they are."""
    touched = broadcast_if_small(waiting.select(*KEY).distinct())
    old = (folded.join(touched, KEY, "left_semi").withColumn("raw", F.explode("raw"))
           .select(*KEY, "tags", "raw.*", "first_batch", "last_batch", "n_changes"))
    # One row per raw point and batch, also where a batch was stored twice or in parts.
    new = (waiting.groupBy(*KEY, "tag_set", "batch").agg(F.first("tags").alias("tags"), latest_copy().alias("value")))
    steps = Window.partitionBy(*KEY, "tag_set").orderBy(F.col("batch").asc_nulls_first())
    before = F.lag("value").over(steps)
    raw = (new.unionByName(old, allowMissingColumns=True)
           .withColumns({"_changed": F.when(before.isNull() | (before != F.col("value")), F.col("batch")),
                         "_last": F.lead("batch").over(steps).isNull()}))
    last = lambda column: F.when(F.col("_last"), column)
    points = raw.groupBy(*KEY).agg(
        F.first("tags").alias("tags"), F.avg(last(F.col("value"))).alias("value"), F.count(last(F.lit(1))).alias("n_points"),
        F.least(F.min("first_batch"), F.min("_changed")).alias("first_batch"),
        F.greatest(F.max("last_batch"), F.max("_changed")).alias("last_batch"),
        (F.coalesce(F.max("n_changes"), F.lit(0)) + F.size(F.collect_set("_changed"))).cast("long").alias("n_changes"),
        F.collect_list(last(F.struct("tag_set", "value"))).alias("raw"))
    return folded.join(touched, KEY, "left_anti").unionByName(with_date(points))


def current_points(spark: SparkSession, table_root: str) -> DataFrame:
    """Every point as of the last stored batch, with the batches that changed it.

    A batch changes a point by adding a raw point to it, or by leaving one with another value. first_batch
    and last_batch are the hours of the first and last such batch, n_changes is how many there were.
    """
    waiting, _ = _waiting(spark, table_root)
    return _with_batches(_folded(spark, table_root), waiting).select(*CHANGE_COLUMNS)


def fold_batches(spark: SparkSession, table_root: str) -> None:
    """Fold the waiting batches into one row per point; only the days that they touch are written anew."""
    waiting, upto = _waiting(spark, table_root)
    if upto is None:
        return
    days = [str(row[0]) for row in waiting.select(F.to_date("ts")).distinct().collect()]
    rows = _with_batches(_folded(spark, table_root, days), waiting)
    (rows.hint("rebalance", "date").write.partitionBy("date")
     .parquet(f"{table_root}/folded/fold={upto}-{uuid.uuid4().hex[:12]}"))


def fold_point_batches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take in the stored history in two parts as it arrived, with a fold between them but none after."""
    history, catalog = (read_table(spark, source_dir, name) for name in ("metric_history", "metric_catalog"))
    root, arrived = scratch_path(spark, "batches"), F.unix_seconds("ingested_at")
    middle = history.select(F.timestamp_seconds(F.floor((F.min(arrived) + F.max(arrived)) / 7200) * 3600)).first()[0]
    append_batches(history.where(F.col("ingested_at") < F.lit(middle)), catalog, root)
    fold_batches(spark, root)
    append_batches(history.where(F.col("ingested_at") >= F.lit(middle)), catalog, root)
    return current_points(spark, root)


# Reference SQL (DuckDB): the raw rows with their series as for normalized points, then what each hour changed.
_SERIES_ROWS_SQL = NORMALIZED_POINTS_SQL.replace("FROM metric_points p", "FROM metric_history p").partition(", folded AS (")[0]
FOLD_POINT_BATCHES_SQL = f"""{_SERIES_ROWS_SQL}, batches AS (
  SELECT measurement, field, series_key, tags, ts, tag_set, date_trunc('hour', ingested_at) AS batch,
         arg_max(value, struct_pack(a := ingested_at, b := value)) AS value
  FROM labelled GROUP BY ALL
), steps AS (
  SELECT *, lag(value) OVER w AS before, lead(batch) OVER w AS later
  FROM batches WINDOW w AS (PARTITION BY measurement, field, series_key, ts, tag_set ORDER BY batch)
), marked AS (
  SELECT *, CASE WHEN before IS NULL OR before <> value THEN batch END AS changed FROM steps
)
SELECT measurement, field, series_key, tags, ts, avg(value) FILTER (WHERE later IS NULL) AS value,
       count(*) FILTER (WHERE later IS NULL) AS n_points, min(changed) AS first_batch, max(changed) AS last_batch,
       count(DISTINCT changed) AS n_changes
FROM marked GROUP BY measurement, field, series_key, tags, ts
"""
