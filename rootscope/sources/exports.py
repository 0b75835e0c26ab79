"""Exported query results: nested series flattened to one typed row per value.

Each export holds series, each with columns (the first is the time) and rows of text values.
Flattening is three posexplodes, so positions (series_index, row_index) are kept and the work is
spread over the exports' partitions. Exports can be read from JSON documents with the declared
nested schema, so no schema inference pass is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootscope.functions.tags import tag_set_label
from rootscope.functions.timefmt import parse_iso_utc
from rootscope.sources.tables import SERIES_EXPORTS, read_table

EXPORT_POINT_COLUMNS = ["export_id", "series_index", "row_index", "field", "measurement", "tags",
                        "ts", "value"]


def read_exports_json(spark: SparkSession, path: str) -> DataFrame:
    """Exports stored as JSON documents, read with the declared nested schema."""
    return spark.read.schema(SERIES_EXPORTS).option("multiLine", "true").json(path)


#: Decimal numbers; a cast alone would also read suffixes and hexadecimal digits.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$|^\s*(?i:nan|[+-]?inf(inity)?)\s*$"


def flatten_exports(exports: DataFrame) -> DataFrame:
    """One row per (export, series, values row, column after the first); bad times are dropped."""
    series = exports.select("export_id", F.posexplode("series").alias("series_index", "s"))
    rows = series.select("export_id", "series_index", "s",
                         F.posexplode("s.values").alias("row_index", "row"))
    value_columns = F.slice(F.col("s.columns"), F.lit(2),
                            F.greatest(F.size(F.col("s.columns")) - 1, F.lit(0)))
    cells = rows.select("export_id", "series_index", "row_index", "s", "row",
                        F.posexplode(value_columns).alias("j", "field"))
    cell = F.get(F.col("row"), F.col("j") + 1)
    out = cells.select(
        "export_id", "series_index", "row_index", "field",
        F.col("s.name").alias("measurement"),
        tag_set_label(F.coalesce(F.col("s.tags"),
                                 F.array().cast("array<struct<key:string,value:string>>")))
         .alias("tags"),
        parse_iso_utc(F.get(F.col("row"), 0)).alias("ts"),
        F.when(cell.rlike(NUMBER), cell.try_cast("double")).alias("value"))
    return out.where(F.col("ts").isNotNull()).select(*EXPORT_POINT_COLUMNS)


def append_export_points(points: DataFrame, path: str) -> DataFrame:
    """Append flattened export rows to a points table partitioned by date, and return the table.

    measurement stays a plain column, since a partition value cannot tell "" from null.
    """
    from rootscope.sources.sinks import store_partitioned, with_date

    return store_partitioned(with_date(points), path, ["date"], mode="append").drop("date")


def import_series_exports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the flattened rows of every stored export to a new points table, and return it."""
    from rootscope.session import scratch_path

    return append_export_points(flatten_exports(read_table(spark, source_dir, "series_exports")),
                                scratch_path(spark, "export-points"))


# Reference SQL (DuckDB) for the flattened exports.
IMPORT_SERIES_EXPORTS_SQL = """
WITH s AS (
  SELECT export_id, unnest(generate_series(1, len(series))) AS si, series FROM series_exports
), s2 AS (
  SELECT export_id, si - 1 AS series_index, series[si] AS s FROM s
), r AS (
  SELECT export_id, series_index, s, unnest(generate_series(1, len(s."values"))) AS ri FROM s2
), c AS (
  SELECT export_id, series_index, ri - 1 AS row_index, s, s."values"[ri] AS row,
         unnest(generate_series(2, len(s.columns))) AS ci
  FROM r
)
SELECT CAST(export_id AS BIGINT) AS export_id, CAST(series_index AS INTEGER) AS series_index,
       CAST(row_index AS INTEGER) AS row_index, s.columns[ci] AS field, s.name AS measurement,
       array_to_string(list_transform(list_sort(coalesce(s.tags, [])),
                       lambda t: coalesce(t.key, '') || ': ' || coalesce(t.value, '')), ', ') AS tags,
       CASE WHEN regexp_matches(row[1], '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?Z$')
            THEN CAST(rtrim(row[1], 'Z') AS TIMESTAMP) END AS ts,
       TRY_CAST(row[ci] AS DOUBLE) AS value
FROM c
WHERE regexp_matches(row[1], '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?Z$')
  AND TRY_CAST(rtrim(row[1], 'Z') AS TIMESTAMP) IS NOT NULL
"""
