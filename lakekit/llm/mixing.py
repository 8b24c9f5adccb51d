"""Mix sources to target weights using Poisson resampling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    concat,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from lakekit.functions.columns import as_column, column, create_small_df
from lakekit.llm.carried import PassthroughColumns
from lakekit.llm.texts import uniform, whole_text
from lakekit.operators.joins import HotKeys, lookup_join
from lakekit.scratch import materialize
from lakekit.session import get_shuffle_partitions

# Maximum number of copies of a document that a task generates in one batch.
COPIES_PER_RUN = 1024


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF is at least `probability`.

    Terms are computed in log space to avoid underflow for large means. The sum stops at 9 standard deviations plus
    20 above the mean, where the tail probability is below double precision.
    """

    def add_term(acc: Column, count: Column) -> Column:
        cdf = acc["reached"] + exp(acc["log_term"])
        return struct(
            (acc["log_term"] + log(mean / (count + 1))).alias("log_term"),
            cdf.alias("reached"),
            (acc["quantile"] + (cdf < probability).cast("int")).alias("quantile"),
        )

    counts = sequence(lit(0), ceil(mean + 9 * sqrt(mean) + 20).cast("int"))
    initial_state = struct(
        (-mean).alias("log_term"), lit(0.0).alias("reached"), lit(0).alias("quantile")
    )
    return when(
        mean > 0, aggregate(counts, initial_state, add_term)["quantile"]
    ).otherwise(0)


def _source_join_key(source: Column) -> Column:
    """Build a null-safe join key from the source name."""
    return coalesce(concat(lit("="), source.cast("string")), lit(""))


def repetition_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    source: str = "source",
    size: Column | str | None = None,
) -> DataFrame:
    """Compute the `size`, target `share` of the mix and document sampling `rate` for each `source`.

    Shares are proportional to `weights`. Sources missing from `weights` get zero, and weights for sources with no
    documents are ignored. Without `weights`, shares are proportional to source size raised to `exponent`. The mix is
    `epochs` times the size of the corpus. `size` gives each document's size and defaults to the UTF-8 byte length
    of `text`; nulls and values below 1 count as 1. A null source is treated as a separate source.
    """
    if epochs < 0 or any(
        not 0 <= weight < float("inf") for weight in (weights or {}).values()
    ):
        raise ValueError("Epochs and weights must be finite and not negative")
    doc_size = greatest(
        octet_length("text") if size is None else as_column(size), lit(1)
    )
    sizes_df = documents.groupBy(column(source).cast("string").alias("source")).agg(
        F.sum(doc_size).alias("size")
    )
    if weights is None:
        weighted_df = sizes_df.withColumn("weight", F.pow("size", lit(exponent)))
    else:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weight_lookup_df = create_small_df(
            documents.sparkSession, rows, "name string, weight double"
        )
        weighted_df = sizes_df.join(
            weight_lookup_df, col("source").eqNullSafe(col("name")), "left"
        ).fillna(0.0, "weight")
    weighted_df = materialize(weighted_df)
    total_size, total_weight = weighted_df.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / col("size")
    return weighted_df.select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def mix_sources(
    documents: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    source: str = "source",
    row_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Replicate each document Poisson(source rate) times and return the copies in random order.

    `rates` comes from `repetition_rates`; sources missing from it are dropped. Adds a zero-based `copy` index and a
    `shuffle_key` by which the result is globally sorted. Existing columns with those names are replaced.
    Counts and order depend only on the seed and each document's id and text, even if null, so task retries and
    reruns produce the same mix, and duplicate rows get the same copy count. The exception is hot ids, whose rows are
    salted by input position so they do not all get the same count and skew one task. Empty input gives empty output.
    """
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    salt = when(
        HotKeys.of(documents, [row_id], COPIES_PER_RUN).is_hot,
        monotonically_increasing_id(),
    )
    row_hash = xxhash64(lit(seed), column(row_id), whole_text(column(text)), salt)
    passthrough = PassthroughColumns(
        documents, source=_source_join_key(column(source)), identity=row_hash
    )
    doc_rates_df = lookup_join(
        passthrough.rows,
        rates.select(_source_join_key(col("source")).alias("source"), "rate"),
        ["source"],
    )
    copy_counts_df = doc_rates_df.withColumn(
        "last_copy", poisson_quantile(col("rate"), uniform("identity")) - 1
    )

    batch_starts = when(
        col("last_copy") >= 0, sequence(lit(0), "last_copy", lit(COPIES_PER_RUN))
    )
    batches_df = copy_counts_df.withColumn("run", explode(batch_starts))
    if not rates.filter(col("rate") > COPIES_PER_RUN).isEmpty():
        # A small, heavily weighted source occupies few partitions. Repartition before replicating it to avoid skew.
        batches_df = batches_df.repartition(n_partitions, "identity", "run")
    batch_end = least(col("run") + COPIES_PER_RUN - 1, "last_copy")
    copies_df = batches_df.withColumn("copy", explode(sequence("run", batch_end)))

    # Keys are uniformly distributed, so equal-width ranges give balanced partitions without sampling.
    keyed_df = passthrough.restored(
        copies_df, {"copy": "copy", "shuffle_key": uniform("identity", "copy")}
    )
    partitioned_df = keyed_df.repartitionById(
        n_partitions,
        least((col("shuffle_key") * n_partitions).cast("int"), lit(n_partitions - 1)),
    )
    return partitioned_df.sortWithinPartitions("shuffle_key")
