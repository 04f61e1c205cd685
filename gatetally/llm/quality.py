"""Filter out documents whose text statistics are outliers for their language and source.

Fixed thresholds only suit one kind of text: German words are longer than English ones, and a forum
has more symbols than a newspaper. Instead, a robust mean and covariance are fitted per language and
source, and a document is rejected if its Mahalanobis distance from that fit is too large. Only
built-in Spark functions are used, and the text statistics are computed without a shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.llm.robust import MinimumCovarianceDeterminant, chi_square_quantile
from gatetally.llm.rows import (
    DOC_KEY,
    with_row_struct,
    key_columns,
    restore,
    text_or_empty,
)
from gatetally.llm.storage import materialise_table, workspace

REPEAT_NGRAM_SIZE = 8
STATISTIC_COLUMNS = [
    "n_words",
    "n_distinct_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_non_letters",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]
# Minimum standard deviation per feature, so small deviations are tolerated in very uniform sources.
STDDEV_FLOORS = {
    "word_length": 0.05,
    "variety": 0.05,
    "symbols": 0.03,
    "capitals": 0.04,
    "non_letters": 0.05,
    "repetition": 0.14,
}

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def compute_text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must be non-null, with the ``STATISTIC_COLUMNS``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words``
    counts words covered by an n-gram of ``REPEAT_NGRAM_SIZE`` words that repeats within the text.
    """
    other_columns = [name for name in texts.columns if name != "text"]
    words = F.array_remove(F.split("text", f"[{_WHITESPACE_CHARS}]+"), "")
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    counts = {
        "n_words": F.size("words"),
        "n_distinct_words": F.size(F.array_distinct("hashes")),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(
            "text", F.lit(rf"[^a-z{_WHITESPACE_CHARS}\p{{L}}\p{{M}}]")
        ),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("hashes")),
    }
    return (
        texts.withColumns({"words": words, "lines": lines})
        .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .select(
            *other_columns,
            *(counts[name].cast("bigint").alias(name) for name in STATISTIC_COLUMNS),
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark re-evaluating ``value`` for each element of a loop."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(word_hashes: Column) -> Column:
    """Count the words covered by repeated n-grams, skipping the sort for texts without repeats."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                *(F.get(sorted_ngrams, i + step)["hash"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_NGRAM_SIZE)),
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))
        )
        n_repeated = _evaluate_once(
            _evaluate_once(F.sort_array(indexed), find_repeated_starts),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_repeated
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(word_hashes) - REPEAT_NGRAM_SIZE + 1)
    ngrams = F.transform(
        starts, lambda i: F.xxhash64(F.slice(word_hashes, i, REPEAT_NGRAM_SIZE))
    )
    return F.when(
        F.size(word_hashes) > REPEAT_NGRAM_SIZE,
        _evaluate_once(ngrams, count_from_ngrams),
    ).otherwise(0)


def _build_features() -> dict[str, Column]:
    """Build features from the statistics, normalised for length and transformed to reduce skew."""

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.col(numerator) / F.greatest(denominator, F.lit(1))))

    return {
        "word_length": F.log(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
        "variety": F.log1p("n_distinct_words")
        / F.log1p(F.greatest("n_words", F.lit(1))),
        "symbols": arcsine_ratio("n_symbols", "word_chars"),
        "capitals": arcsine_ratio("n_capitals", "word_chars"),
        "non_letters": arcsine_ratio("n_non_letters", "word_chars"),
        "repetition": arcsine_ratio("n_repeat_words", "n_words"),
    }


def evaluate_quality(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    min_words: int = 20,
    max_repeat_percent: int = 30,
    quantile: float = 0.9999,
    min_group_size: int = 30,
) -> DataFrame:
    """Add the ``STATISTIC_COLUMNS``, ``base_failed``, the robust ``distance`` and a ``kept`` flag.

    A document fails the base rules, and gets a null distance, if it has no words, fewer than
    ``min_words``, or more than ``max_repeat_percent`` of its words in repeats, so a null text
    fails. Other documents are kept unless their distance from their group's fit exceeds the
    chi-square threshold for ``quantile``.

    Nulls in the ``by`` columns are grouped like any other value. Documents with identical
    statistics are deduplicated before fitting, so mass duplicates cannot dominate the fit. A group
    with fewer than ``min_group_size`` distinct points falls back to its parent group, which drops
    the last column of ``by``. If the whole corpus is too small, only the base rules apply.
    """
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    base_failed = (n_words < max(min_words, 1)) | too_repetitive
    group_values = F.array(*(F.col(name).cast("string") for name in by)).cast(
        "array<string>"
    )
    scopes = F.array(
        *(
            F.xxhash64(F.to_json(F.slice(group_values, 1, n)))
            for n in range(len(by) + 1)
        )
    )
    estimator = MinimumCovarianceDeterminant(STDDEV_FLOORS)

    def build_points(df: DataFrame) -> DataFrame:
        passed = df.filter(~base_failed).withColumns(_build_features())
        return passed.select("*", F.posexplode("scopes").alias("depth", "scope"))

    with workspace(docs.sparkSession) as save_result:
        texts = docs.select(*key_columns(*by), scopes.alias("scopes"), text_or_empty())
        stats = materialise_table(compute_text_statistics(texts).distinct())
        training_points = materialise_table(
            build_points(stats.drop(*DOC_KEY).distinct()).select(
                "scope", *STDDEV_FLOORS
            )
        )
        distances = (
            estimator.distances(
                build_points(stats), estimator.fit(training_points, min_group_size)
            )
            .groupBy(*DOC_KEY)
            .agg(F.sqrt(F.max_by("squared_distance", "depth")).alias("distance"))
        )
        scored = save_result(stats.drop("scopes").join(distances, DOC_KEY, "left"))

    is_outlier = (
        F.col("distance") > chi_square_quantile(quantile, len(STDDEV_FLOORS)) ** 0.5
    )
    return restore(
        with_row_struct(docs, *key_columns(*by)).join(scored, DOC_KEY),
        *STATISTIC_COLUMNS,
        base_failed=base_failed,
        distance=F.col("distance"),
        kept=~base_failed & ~F.coalesce(is_outlier, F.lit(False)),
    )
