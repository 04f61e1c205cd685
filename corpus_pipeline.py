"""Turn raw documents into training batches in five stages, each materialised as a Parquet table.

A stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve their input columns, including any extra ones, and every stage returns an empty
table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally.llm.jaccard import drop_near_duplicates
from gatetally.llm.mixing import mix_sources
from gatetally.llm.packing import pack_batches
from gatetally.llm.plans import read_table
from gatetally.llm.quality import evaluate_quality
from gatetally.llm.recompression import remove_repeated_passages
from gatetally.llm.rows import alias_extra_columns
from gatetally.llm.storage import materialise_table, workspace
from gatetally.llm.tokens import Tokenizer


def keep_ordinary_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicates of a document all pass or all fail.
    """
    inputs, original_columns = alias_extra_columns(docs)
    return evaluate_quality(inputs).filter("kept").select(*original_columns)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and deduplicate repeated rows.

    Documents without words belong to no cluster and are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 35-word passages and drop documents that lose every word.

    ``n_chars`` is recomputed for modified documents. The rest, including those without text, are
    unchanged.
    """
    inputs, original_columns = alias_extra_columns(docs)
    deduped = remove_repeated_passages(inputs, length=35).filter(
        "n_removed = 0 or n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        deduped = deduped.withColumn("n_chars", n_chars)
    return deduped.select(*original_columns)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents so that each source is weighted by the square root of its size.

    Null counts as its own source. Upsampled copies keep the original document's id.
    """
    inputs, original_columns = alias_extra_columns(docs)
    return mix_sources(inputs).select(*original_columns)


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including duplicate and empty ones, and pack the sequences in batches."""
    return pack_batches(docs, Tokenizer.from_file())


STAGES = [
    ("quality_rules", keep_ordinary_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in a data folder and return the packed sequences."""
    docs = read_table(spark, sf_dir)
    *upstream_stages, (_, last_stage) = STAGES
    with workspace(spark) as persist_result:
        for _, stage in upstream_stages:
            docs = materialise_table(stage(spark, docs, sf_dir))
        return persist_result(last_stage(spark, docs, sf_dir))
