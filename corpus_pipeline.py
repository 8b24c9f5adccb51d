"""Pipeline from raw documents to packed training sequences. Each stage reads the previous stage's persisted output.

Every stage treats null text as empty, reads text without truncation, treats nulls in other columns as regular
values, and returns empty output for empty input. Extra input columns are dropped regardless of their names.
Duplicate rows are processed independently, except in deduplication, which keeps one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from lakekit.llm.jobs import (
    MIX_EXPONENT,
    filter_by_quality,
    build_packed_pieces,
    read_corpus,
)
from lakekit.llm.mixing import mix_sources, repetition_rates
from lakekit.llm.pii import mask_pii
from lakekit.llm.simhash import SimHashDedup
from lakekit.llm.texts import limit_arrow_batch_size
from lakekit.scratch import IterationCheckpointer, short_lived

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts, or all documents if none is labeled."""
    limit_arrow_batch_size(spark)
    return filter_by_quality(docs, sf_dir).select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    limit_arrow_batch_size(spark)
    return SimHashDedup(shingle_words=3, max_distance=3).drop_copies(
        docs.select(*DOCUMENT_COLUMNS)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` where the text length changes. No rows are dropped."""
    limit_arrow_batch_size(spark)
    masked = mask_pii(
        docs.select(*DOCUMENT_COLUMNS, length("text").alias("length_before"))
    )
    n_chars = when(length("text") != col("length_before"), length("text")).otherwise(
        col("n_chars")
    )
    return masked.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample sources to their target weights for one shuffled epoch. Upsampled rows keep their `doc_id`."""
    return mix_sources(docs, repetition_rates(docs, exponent=MIX_EXPONENT)).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the tokenized chunks packed into training sequences. `doc_position` distinguishes repeated documents."""
    limit_arrow_batch_size(spark)
    return build_packed_pieces(docs)


PIPELINE_STAGES = [
    ("quality", drop_low_quality),
    ("near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage writes Parquet under `spark.checkpoint.dir`. Only the final stage's output is retained.
    """
    docs = read_corpus(spark, sf_dir)
    checkpointer = IterationCheckpointer(spark)
    for _, stage in PIPELINE_STAGES:
        with short_lived(spark):
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
