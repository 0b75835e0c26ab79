"""Tables this library keeps: partitioned Parquet writes and keyed upserts.

An upsert merges new rows with those of the partitions they touch, and overwrites only these
partitions. Spark puts the new files in place when all of them are written, so the job can read
the files that it replaces, and a crash before that leaves the table as it was. One writer per
table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rootscope.session import scratch_path


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging copies only)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def with_date(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add the UTC calendar date used as the first partition column."""
    return df.withColumn("date", F.to_date(F.col(ts)))


#: Columns whose values may be empty, which a folder's name could not tell from null. Their tables are
#: partitioned by a copy with a letter in front, and keep the column itself as it is.
ENCODED = {"measurement": "measurement_part"}


def _folders(partition_cols: Sequence[str]) -> list[str]:
    return [ENCODED.get(c, c) for c in partition_cols]


def _with_folders(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    return df.withColumns({ENCODED[c]: F.concat(F.lit("m"), c) for c in partition_cols if c in ENCODED})


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Read a partitioned table with a declared schema, or None when it does not exist yet."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).where(_a_row(schema)).select(schema.fieldNames())


def read_partitions_of(rows: DataFrame, path: str, partition_cols: Sequence[str],
                       schema: T.StructType) -> DataFrame:
    """The stored rows of the partitions that rows fall in; no other partition is read."""
    folders = _folders(partition_cols)
    touched = _with_folders(rows.select(*partition_cols), partition_cols).select(folders).distinct()
    encoded = [T.StructField(f, T.StringType()) for f in folders if f not in schema.fieldNames()]
    stored = rows.sparkSession.read.schema(T.StructType(schema.fields + encoded)).parquet(path).where(_a_row(schema))
    same = [stored[f].eqNullSafe(touched[f]) for f in folders]
    return stored.join(touched, same, "left_semi").select(schema.fieldNames())


def _a_row(schema: T.StructType):
    """False for the rows that only mark an emptied partition."""
    return F.col("ts").isNotNull() if "ts" in schema.fieldNames() else F.lit(True)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      mode: str = "append", clustered: bool = False) -> None:
    """Write rows clustered by their partition values; large partitions spread over several tasks.

    clustered says that each task's rows already lie in few partitions of the table, and saves the shuffle.
    """
    folders = _folders(partition_cols)
    rows = _with_folders(df, partition_cols)
    ((rows if clustered else rows.hint("rebalance", *folders))
       .write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*folders)
       .parquet(path))


def replace_days(rows: DataFrame, path: str, days: Sequence, partition_cols: Sequence[str],
                 schema: T.StructType) -> None:
    """Let rows, all of the given days (dates), take the place of everything the table holds of them.

    partition_cols start with date. A partition that gets no rows is left with one that has no ts, which
    readers pass over. Other days stay untouched. A stopped run leaves whole partitions, old or new, and
    is made good by running it again.
    """
    rows = rows.select(schema.fieldNames())
    stored = read_partitioned(rows.sparkSession, path, schema)
    if stored is not None:
        old = stored.where(F.col("date").isin(list(days))).select(*partition_cols).distinct()
        emptied = old.join(rows.select(*partition_cols).distinct(), list(partition_cols), "left_anti")
        rows = rows.unionByName(emptied, allowMissingColumns=True)
    write_partitioned(rows, path, partition_cols, mode="overwrite")


def store_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      mode: str = "overwrite") -> DataFrame:
    """Write rows by partition and return the table's rows as stored."""
    write_partitioned(df, path, partition_cols, mode)
    return read_partitioned(df.sparkSession, path, df.schema)


def append_new(rows: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Append the different rows that the table does not hold yet, so a repeated batch adds nothing."""
    rows = rows.distinct()
    if path_exists(rows.sparkSession, path):
        rows = rows.subtract(read_partitions_of(rows, path, partition_cols, rows.schema))
    write_partitioned(rows, path, partition_cols)


def upsert(spark: SparkSession, new_rows: DataFrame, path: str, keys: Sequence[str],
           partition_cols: Sequence[str], schema: T.StructType, stored: bool = False) -> None:
    """Insert or replace rows by key. new_rows must hold each key once and all schema columns.

    Only partitions that receive new rows are rewritten; every other partition is untouched. The new rows
    are read several times, and first stored for that unless stored says that they come from files already.
    """
    cols = [f.name for f in schema.fields]
    new_rows = new_rows.select(*cols)
    if not path_exists(spark, path):
        write_partitioned(new_rows, path, partition_cols, mode="overwrite")
        return
    staging = scratch_path(spark, "upsert-staging")
    if not stored:
        new_rows.write.parquet(staging)
        new_rows = spark.read.schema(schema).parquet(staging)
    existing = read_partitions_of(new_rows, path, partition_cols, schema)
    kept = existing.join(new_rows.select(*keys), list(keys), "left_anti")
    write_partitioned(kept.select(*cols).unionByName(new_rows), path, partition_cols, mode="overwrite")
    remove_own_folder(spark, staging)
