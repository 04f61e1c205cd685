"""Plans that run the corpus operators: each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory holds ``documents``, ``labels`` and ``embeddings``, each as ``NAME.parquet``.
Where an equivalent DuckDB query exists, it is defined next to the plan.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally.llm import bit_slices, toxicity
from gatetally.llm.jaccard import near_duplicate_components
from gatetally.llm.licenses import scan_licenses
from gatetally.llm.mixing import mix_sources
from gatetally.llm.packing import pack_batches
from gatetally.llm.quality import evaluate_quality
from gatetally.llm.recompression import remove_repeated_passages
from gatetally.llm.rows import text_bytes, text_or_empty
from gatetally.llm.sharding import assign_shards, write_shards
from gatetally.llm.suffix_index import remove_repeated_bytes
from gatetally.llm.tokens import Tokenizer
from gatetally.sources.datasets import table_path
from gatetally.sources.scratch import create_scratch_folder, scratch_scope

# Phrases whose exact matches are counted in the license report.
BASE_PHRASES = ("all rights reserved", "cc by", "general public license")
# Bytes used by a shard record's id, in addition to its text.
_RECORD_OVERHEAD = 8


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def _to_sorted_csv(names: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(names)), ",")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability for every abuse category and for overall toxicity.

    Toxicity comes last in the classifier chain. The labels are binary (toxic or not), so the
    training categories are derived from keywords.
    """
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    categories = [*toxicity.CATEGORY_KEYWORDS, toxicity.OTHER_ABUSE]
    with scratch_scope():
        sample = toxicity.with_keyword_categories(
            toxicity.sample_labelled_documents(docs, labels)
        )
        chain = toxicity.train_chain(sample, [*categories, "toxic"])
    return toxicity.score_toxicity(docs, chain).select(
        "doc_id",
        F.array_contains("categories", "toxic").alias("is_toxic"),
        F.col("p_toxic").alias("toxic_score"),
        *(f"p_{category}" for category in categories),
        _to_sorted_csv(F.array_remove("categories", "toxic")).alias("categories"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license notices and summarise exact matches of ``BASE_PHRASES``."""
    base_matches = F.filter(
        "notices", lambda match: match.phrase.isin(*BASE_PHRASES) & (match.edits == 0)
    )
    scanned = scan_licenses(read_table(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        _to_sorted_csv(F.col("base.label")).alias("base_labels"),
        _to_sorted_csv(F.col("labels")).alias("labels"),
        "score",
        "notices",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 400-byte substrings that occur more than once."""
    return remove_repeated_bytes(read_table(spark, data_dir), length=400).select(
        "doc_id",
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate components using four-word shingles and a Jaccard threshold of 0.85."""
    components = near_duplicate_components(
        read_table(spark, data_dir), width=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (s) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM words
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is typical of its language and source."""
    return evaluate_quality(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.round("distance", 6).alias("distance"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 35-word passages that occur more than once."""
    normalised_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    return remove_repeated_passages(read_table(spark, data_dir), length=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
words AS (
    SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place,
        unnest([md5(array_to_string(w[i:i + 34], ' ')) FOR i IN range(1, len(w) - 33)]) AS passage
    FROM texts),
starts AS (
    SELECT *, passage IS NOT NULL AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM words),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY ALL
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten other vectors by inner product for each id divisible by 100."""
    vectors = bit_slices.quantise(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % 100 == 0)
    return bit_slices.search(bit_slices.build_index(vectors), queries, k=10)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and assign each sequence a length bucket and a batch slot."""
    return pack_batches(read_table(spark, data_dir), Tokenizer.from_file())


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards balanced by row count and return their manifest."""
    sharded = assign_shards(read_table(spark, data_dir), n_shards=24)
    return write_shards(sharded, f"{create_scratch_folder(spark)}/shards").select(
        "doc_id",
        (F.length(text_bytes()).cast("bigint") + _RECORD_OVERHEAD).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
