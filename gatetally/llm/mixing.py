"""Mix sources to target weights by Poisson resampling.

A source whose target share of the mix exceeds its share of the corpus is upsampled, and the others
are downsampled. Each document's copy count is drawn from a Poisson distribution with its source's
repeat rate as the mean. The draw depends only on the document and the seed, so no source has to be
collected or ranked, and a retried task produces the same copies.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.llm.rows import with_row_struct, restore, text_or_empty
from gatetally.llm.storage import materialise_table
from gatetally.operators.joins import broadcast_if_small, join_null_safe


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the ``size``, ``target_weight`` and required ``repeat_rate`` of each ``source``.

    A document's size is its character count plus one for an end marker. ``weights`` are normalised
    to sum to one over the sources present, and an unlisted source gets zero. Without ``weights``,
    a source's weight is its size to the power ``exponent``. The expected size of the mix is
    ``epochs`` times that of the corpus.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("weights and epochs must not be negative")
    weight = (
        F.pow("size", exponent) if weights is None else _lookup_source_weight(weights)
    )
    sizes = docs.groupBy("source").agg(
        F.sum(F.length(text_or_empty()) + 1).alias("size")
    )
    sources = materialise_table(sizes.withColumn("weight", weight))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    target_weight = F.col("weight") / (total_weight or 1.0)
    rate = target_weight * (epochs * (total_size or 0)) / F.col("size")
    return sources.select(
        "source",
        "size",
        target_weight.alias("target_weight"),
        rate.alias("repeat_rate"),
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    weight = F.when(F.lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(F.col("source").eqNullSafe(source), float(value))
    return weight.otherwise(0.0)


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    Terms are computed in log space because exp(-mean) underflows to zero for a mean over 745.
    The search stops once the remaining tail is below double precision.
    """

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc["reached"] + F.exp(acc["log_term"])
        return F.struct(
            (acc["log_term"] + F.log(mean / k)).alias("log_term"),
            cdf.alias("reached"),
            (acc["count"] + (cdf < probability).cast("int")).alias("count"),
        )

    term_indices = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 20))
    initial_state = F.struct(
        (-mean).alias("log_term"), F.lit(0.0).alias("reached"), F.lit(0).alias("count")
    )
    return F.when(
        mean > 0, F.aggregate(term_indices, initial_state, add_term)["count"]
    ).otherwise(0)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document copy, in a global pseudo-random order.

    Adds ``target_weight``, ``repeat_rate``, ``n_copies``, a zero-based ``copy_no`` and the
    ``shuffle_key`` by which the result is sorted. Documents that draw zero copies are dropped. Null
    is treated as a separate source, and rows with the same id, text and source draw the same count.
    See :func:`compute_source_rates` for how sources are weighted.
    """
    rates = broadcast_if_small(compute_source_rates(docs, weights, exponent, epochs))
    rows = with_row_struct(
        docs, "source", F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    )
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2**52
    copies = (
        join_null_safe(rows, rates, ["source"])
        .withColumn("n_copies", poisson_quantile(uniform, F.col("repeat_rate")))
        .select(
            "*",
            F.posexplode(F.array_repeat(F.lit(True), "n_copies")).alias("copy_no", "_"),
        )
        .withColumn("shuffle_key", F.xxhash64("draw", "copy_no"))
    )
    added_columns = [
        "target_weight",
        "repeat_rate",
        "n_copies",
        "copy_no",
        "shuffle_key",
    ]
    # Duplicate rows share a key; breaking ties by partition id lets the sort spread them over tasks.
    return restore(copies, *added_columns).orderBy(
        "shuffle_key", F.spark_partition_id()
    )
