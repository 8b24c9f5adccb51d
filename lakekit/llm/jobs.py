"""Jobs that run each operator on its full table with production settings. Each job takes (spark, data_dir)."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from lakekit.jobs.workspace import read_input
from lakekit.llm.embeddings import EmbeddingDedup
from lakekit.llm.extraction import extract_main_text
from lakekit.llm.mixing import mix_sources, repetition_rates
from lakekit.llm.packing import SEQUENCE_LENGTH, pack_documents
from lakekit.llm.pii import CORE_KINDS, find_pii
from lakekit.llm.quality import QualityModel, describe
from lakekit.llm.sharding import assign_shards, record_size, text_key
from lakekit.llm.simhash import SimHashDedup
from lakekit.llm.texts import limit_arrow_batch_size, whole_text
from lakekit.llm.tokens import TokenLookup, count_tokens, get_tokenizer_path
from lakekit.scratch import materialize

N_SHARDS = 40
N_FOLDS = 5
END_OF_DOCUMENT_ID = 1
# Weight each source by the square root of its size, which upsamples small sources without making weights uniform.
MIX_EXPONENT = 0.5


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_input(spark, data_dir, table)


def is_held_out() -> Column:
    """Flag a deterministic 20% of ids whose labels are excluded from training and used to evaluate the classifier."""
    return coalesce(crc32(col("doc_id").cast("string")) % N_FOLDS == 0, lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "labels").filter(~is_held_out())


def filter_by_quality(documents: DataFrame, data_dir: str) -> DataFrame:
    """Fit a quality classifier on the training split and return all documents predicted to be high quality."""
    labels = read_training_labels(documents.sparkSession, data_dir)
    return (
        QualityModel.fit(describe(documents, labels), labels)
        .score(documents)
        .filter(col("predicted") == 1)
    )


def _ids_crc32(pieces: pa.Array) -> pa.Array:
    token_ids = pieces.values.to_numpy().astype("<u4")
    return pa.array(
        [
            zlib.crc32(token_ids[start:end])
            for start, end in pairwise(pieces.offsets.to_pylist())
        ],
        pa.int64(),
    )


def build_packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents and return each piece's position in the training sequences, token ids and their checksum."""
    pieces = pack_documents(
        documents,
        TokenLookup.build(documents, get_tokenizer_path()),
        END_OF_DOCUMENT_ID,
    )
    checksum = arrow_udf(_ids_crc32, "long")("ids").alias("ids_crc32")
    layout_cols = ["doc_tokens", "sequence_id", "offset", "doc_position"]
    return pieces.select("doc_id", "start", "length", checksum, *layout_cols, "ids")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and holdout flag."""
    features_df = describe(read_corpus(spark, data_dir))
    scored_df = QualityModel.fit(
        features_df, read_training_labels(spark, data_dir)
    ).score(features_df, col("statistics"))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def audit_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of core PII spans, plus all spans formatted as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_pii(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CORE_KINDS
        ),
        sha2(format_spans(filter_spans(*CORE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def plan_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes.

    `grown_shard` is null because adding a shard shifts all shard boundaries.
    """
    records = read_corpus(spark, data_dir).select(
        "doc_id",
        record_size().alias("size"),
        crc32(whole_text("text")).alias("text_crc32"),
        text_key().alias("key"),
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(records, N_SHARDS, "size", "key")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch of documents, with each source at its target weight."""
    documents = read_corpus(spark, data_dir)
    return mix_sources(documents, repetition_rates(documents, exponent=MIX_EXPONENT))


def count_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than a training sequence."""
    documents = read_corpus(spark, data_dir)
    byte_counts_df = documents.select(
        "doc_id", octet_length(whole_text("text")).cast("long").alias("n_bytes"), "text"
    )
    token_counts_df = count_tokens(
        byte_counts_df, TokenLookup.build(documents, get_tokenizer_path())
    )
    return token_counts_df.drop("text").withColumn(
        "over_limit", col("n_tokens") > SEQUENCE_LENGTH
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is the representative to keep."""
    marked_df = EmbeddingDedup().mark(
        read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    return marked_df.drop("embedding")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of all document pieces packed into fixed-length training sequences."""
    return build_packed_pieces(read_corpus(spark, data_dir)).drop("ids")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = SimHashDedup().groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
