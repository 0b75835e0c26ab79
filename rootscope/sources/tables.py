"""Input tables: names, expected schemas and validated readers.

Every reader takes the folder that holds the tables as an argument; nothing here names a
particular data location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TAG = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

METRIC_POINTS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("measurement", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("tags", T.ArrayType(TAG)),
    T.StructField("value", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CATALOG_ENTRY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("partitions", T.ArrayType(T.StringType())),
    T.StructField("value_field", T.StringType()),
])

METRIC_CATALOG = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("db", T.StringType()),
    T.StructField("measurements", T.ArrayType(CATALOG_ENTRY)),
])

EXPORT_SERIES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("tags", T.ArrayType(TAG)),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("values", T.ArrayType(T.ArrayType(T.StringType()))),
])

SERIES_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("series", T.ArrayType(EXPORT_SERIES)),
])

ARTICLE_DOC = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("web_url", T.StringType()),
    T.StructField("snippet", T.StringType()),
    T.StructField("lead_paragraph", T.StringType()),
    T.StructField("print_page", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("headline", T.StructType([
        T.StructField("main", T.StringType()),
        T.StructField("kicker", T.StringType()),
        T.StructField("content_kicker", T.StringType()),
        T.StructField("print_headline", T.StringType()),
    ])),
    T.StructField("byline", T.StructType([
        T.StructField("original", T.StringType()),
        T.StructField("organization", T.StringType()),
    ])),
    T.StructField("pub_date", T.StringType()),
    T.StructField("document_type", T.StringType()),
    T.StructField("section_name", T.StringType()),
    T.StructField("type_of_material", T.StringType()),
    T.StructField("word_count", T.LongType()),
])

ARTICLES_ARCHIVE = T.StructType([
    T.StructField("archive_file", T.StringType()),
    T.StructField("response", T.StructType([
        T.StructField("meta", T.StructType([T.StructField("hits", T.LongType())])),
        T.StructField("docs", T.ArrayType(ARTICLE_DOC)),
    ])),
])

ARTICLE_SEARCHES = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("query", T.StringType()),
])

WATCHED_METRICS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("metric_source_id", T.LongType()),
    T.StructField("measurement_name", T.StringType()),
    T.StructField("value_field", T.StringType()),
])

ALERT_THRESHOLDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("metric_id", T.LongType()),
    T.StructField("low_value", T.DecimalType(10, 0)),
    T.StructField("high_value", T.DecimalType(10, 0)),
    T.StructField("count", T.IntegerType()),
    T.StructField("interval", T.IntegerType()),
])

SUBSCRIBERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
])

ALERT_RULES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("threshold_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
])

INCIDENT_REPORTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("threshold_id", T.LongType()),
])

ALERT_RECORDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("report_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("triggered", T.TimestampType()),
    T.StructField("resolved", T.TimestampType()),
])

ALERT_RESOLUTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("threshold_id", T.LongType()),
    T.StructField("resolved", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

METRIC_SOURCES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("database", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "metric_points": METRIC_POINTS,
    "metric_history": METRIC_POINTS,
    "metric_catalog": METRIC_CATALOG,
    "series_exports": SERIES_EXPORTS,
    "articles_archive": ARTICLES_ARCHIVE,
    "article_searches": ARTICLE_SEARCHES,
    "watched_metrics": WATCHED_METRICS,
    "alert_thresholds": ALERT_THRESHOLDS,
    "subscribers": SUBSCRIBERS,
    "alert_rules": ALERT_RULES,
    "incident_reports": INCIDENT_REPORTS,
    "alert_records": ALERT_RECORDS,
    "alert_resolutions": ALERT_RESOLUTIONS,
    "metric_sources": METRIC_SOURCES,
}


class SchemaMismatch(ValueError):
    """Raised when a stored table does not have the columns and types a job needs."""


def _simple(dt: T.DataType) -> str:
    return dt.simpleString()


def check_schema(actual: T.StructType, expected: T.StructType, table: str) -> None:
    """Every expected column must exist with the expected type; extra columns are allowed."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif _simple(have[field.name]) != _simple(field.dataType):
            problems.append(f"{field.name} is {_simple(have[field.name])}, "
                            f"expected {_simple(field.dataType)}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one stored table, checking its schema from the file footers before any data is read.

    All times in these tables are UTC, and hour, minute and date truncation and ISO text must
    follow UTC too, so the session time zone is pinned to UTC here.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(table_path(source_dir, name))
    expected = SCHEMAS.get(name)
    if expected is not None:
        check_schema(df.schema, expected, name)
        df = df.select(*[f.name for f in expected.fields])
    return df


def load_typed(df: DataFrame, keep_strings: bool = True) -> DataFrame:
    """Stored feature or score rows with checked types.

    Long, integer, double and string columns stay as they are (timestamps and dates too);
    decimals become doubles; any other type is an error naming the column.
    """
    out = []
    for f in df.schema.fields:
        dt = f.dataType
        if isinstance(dt, T.DecimalType):
            out.append(df[f.name].cast("double").alias(f.name))
        elif isinstance(dt, (T.LongType, T.IntegerType, T.DoubleType, T.TimestampType, T.DateType,
                             T.TimestampNTZType)) or (keep_strings and isinstance(dt, T.StringType)):
            out.append(df[f.name])
        else:
            raise SchemaMismatch(f"column {f.name} has unsupported type {dt.simpleString()}")
    return df.select(*out)


def load_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored features table, and check its column types before any row is read."""
    from rootscope.sources.sinks import ENCODED

    table = load_typed(spark.read.parquet(path))
    return table.where(table["ts"].isNotNull()).drop(*ENCODED.values())  # rows without ts mark emptied partitions
