"""Training sequences from raw documents, in stages that are each written before the next reads them.

Each stage takes (spark, docs, folder of stored tables). All but the last return the columns of docs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootscope.llm.decontaminate import benchmark_hits
from rootscope.llm.jaccard import similar_documents
from rootscope.llm.packing import pack_documents
from rootscope.llm.quality import quality_score, train_quality
from rootscope.llm.credentials import redact_secrets
from rootscope.session import cut_lineage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and all without words."""
    groups = similar_documents(docs)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    # Stored first: a filter pushed below the search would split each text again for every match.
    hits = cut_lineage(benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))
    return hits.where("hits.n_hit = 0").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, packed into sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good),
    ("near_copies", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
