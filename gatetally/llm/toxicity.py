"""Multi-label toxicity scoring with a chain of logistic regressions.

Categories are correlated: insults often co-occur with contempt. In a classifier chain (Read et al.,
"Classifier Chains for Multi-label Classification", 2011) each model therefore takes the document's
words and the probabilities of all earlier categories as features. Training uses out-of-fold
probabilities to avoid label leakage, which would make later models give them far more weight than
is justified on unseen text.

The chain is fitted on a bounded sample of labelled rows, using word counts computed in Spark to
select a bounded vocabulary. Scoring reads every document once and needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetally.llm.rows import with_row_struct, long_array, restore, text_or_empty
from gatetally.llm.storage import materialise_table
from gatetally.llm.words import (
    ALPHANUMERIC_LOWER_TABLE,
    iter_text_chunks,
    to_hash_list_array,
    sorted_unique,
    hash_words,
)

# English keywords for assigning abuse categories to documents already labelled toxic.
CATEGORY_KEYWORDS = {
    "insult": ("clown", "dumb", "fool", "idiot", "imbecile", "moron", "stupid"),
    "contempt": ("failure", "loser", "pathetic", "useless", "worthless"),
    "disgust": ("disgusting", "filth", "garbage", "scum", "trash", "vermin"),
}
OTHER_ABUSE = "other_abuse"


@dataclass(frozen=True)
class CategoryClassifier:
    """One category's model, with weights for its ``words``, earlier categories and the bias."""

    category: str
    words: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class ClassifierChain:
    """Ordered classifiers whose ``words`` index into a shared ``vocabulary`` of word hashes."""

    vocabulary: np.ndarray
    links: tuple[CategoryClassifier, ...]

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Return a row of per-category probabilities for each lower-cased text."""
        word_hashes, offsets = hash_words(texts, ALPHANUMERIC_LOWER_TABLE)
        presence = _build_presence_matrix(
            word_hashes.view(np.int64), np.diff(offsets), self.vocabulary
        )
        probabilities = np.empty((len(texts), 0))
        for model in self.links:
            logits = (
                _build_design_matrix(presence, model.words, probabilities)
                @ model.weights
            )
            probabilities = np.column_stack([probabilities, _sigmoid(logits)])
        return probabilities


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, seed: int = 0
) -> DataFrame:
    """Materialise a sample of up to ``max_rows`` labelled documents with their distinct ``words``.

    ``labels`` has ``doc_id`` and one 0/1 column per category; rows containing nulls are dropped.
    The ids with the lowest hashes are sampled, and rows are deduplicated by id.
    """

    @F.arrow_udf("array<bigint>")
    def hash_distinct_words(texts: pa.Array) -> pa.Array:
        hashed = (
            hash_words(chunk, ALPHANUMERIC_LOWER_TABLE)
            for _, chunk in iter_text_chunks(texts)
        )
        return to_hash_list_array(
            [
                sorted_unique(hashes[a:b])
                for hashes, offsets in hashed
                for a, b in pairwise(offsets)
            ]
        )

    categories = [name for name in labels.columns if name != "doc_id"]
    max_labels = (F.max(F.col(name).cast("int")).alias(name) for name in categories)
    deduplicated_labels = labels.dropna().groupBy("doc_id").agg(*max_labels)
    sampled_labels = deduplicated_labels.orderBy(
        F.xxhash64(F.lit(seed), "doc_id")
    ).limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("doc_id", *categories).agg(F.max("text").alias("text"))
    return materialise_table(
        texts.select(
            "doc_id",
            *categories,
            hash_distinct_words(_lowercase_text_bytes()).alias("words"),
        )
    )


def with_keyword_categories(
    sample: DataFrame,
    label: str = "toxic",
    keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Derive category labels from ``keywords`` for a sample that only has one binary ``label``.

    A toxic document gets every category with a matching keyword, or ``OTHER_ABUSE`` if none match.
    """
    is_toxic = F.col(label) == 1
    conditions = {}
    for category, words in keywords.items():
        hashes, _ = hash_words(
            [word.lower().encode() for word in words], ALPHANUMERIC_LOWER_TABLE
        )
        conditions[category] = F.arrays_overlap(
            "words", long_array(hashes.view(np.int64).tolist())
        )
    conditions[OTHER_ABUSE] = ~reduce(or_, conditions.values(), F.lit(False))
    return sample.withColumns(
        {
            name: (is_toxic & condition).cast("int")
            for name, condition in conditions.items()
        }
    )


def train_chain(
    sample: DataFrame,
    categories: Sequence[str],
    folds: int = 3,
    words_per_model: int = 192,
    l2_penalty: float = 0.02,
) -> ClassifierChain:
    """Fit one model per category, in order, on the output of :func:`sample_labelled_documents`.

    Each model uses the ``words_per_model`` words most associated with its category and is
    regularised by ``l2_penalty``. Out-of-fold models also exclude the held-out fold from feature
    selection. An empty sample gives every category a probability of 0.5.
    """
    if folds < 2 or not categories:
        raise ValueError("a chain needs at least two folds and one category")
    fold = F.pmod(F.hash("doc_id"), folds).alias("fold")
    sample = sample.select(fold, F.array(*categories).alias("labels"), "words")
    selected_words = _select_word_features(
        sample, len(categories), folds, words_per_model
    )
    vocabulary = sorted_unique(
        np.array([w for words in selected_words.values() for w in words], np.int64)
    )
    known_words = F.array_intersect(long_array(vocabulary.tolist()), "words")
    table = sample.withColumn("words", known_words).toArrow()

    words = pc.list_flatten(table["words"])
    counts = pc.list_value_length(table["words"])
    presence = _build_presence_matrix(words.to_numpy(), counts.to_numpy(), vocabulary)
    labels = pc.list_flatten(table["labels"]).to_numpy().reshape(-1, len(categories))
    fold_ids = table["fold"].to_numpy()
    out_of_fold_probs = np.zeros(labels.shape)
    classifiers = []
    for i, category in enumerate(categories):
        # Fold number ``folds`` is empty, so the last model trains on all rows and is the one kept.
        is_last = i == len(categories) - 1
        for held_out in range(folds * is_last, folds + 1):
            word_indices = np.searchsorted(
                vocabulary, sorted(selected_words.get((i, held_out), []))
            )
            features = _build_design_matrix(
                presence, word_indices, out_of_fold_probs[:, :i]
            )
            is_held_out = fold_ids == held_out
            weights = _fit_logistic_regression(
                features[~is_held_out], labels[~is_held_out, i], l2_penalty
            )
            out_of_fold_probs[is_held_out, i] = _sigmoid(
                features[is_held_out] @ weights
            )
        classifiers.append(CategoryClassifier(category, word_indices, weights))
    return ClassifierChain(vocabulary, tuple(classifiers))


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add a ``p_NAME`` probability per category and the ``categories`` that exceed ``threshold``.

    Text that is null, empty or entirely out of vocabulary gets the baseline set by the bias terms.
    """

    @F.arrow_udf("array<double>")
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        rows = [
            row for _, chunk in iter_text_chunks(texts) for row in chain.predict(chunk)
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    scores = {model.category: F.col("scores")[i] for i, model in enumerate(chain.links)}
    flagged = F.array(
        *(F.when(score > threshold, name) for name, score in scores.items())
    )
    return restore(
        with_row_struct(
            docs, predict_probabilities(_lowercase_text_bytes()).alias("scores")
        ),
        **{f"p_{name}": score for name, score in scores.items()},
        categories=F.array_compact(flagged),
    )


def _lowercase_text_bytes() -> Column:
    return F.lower(text_or_empty()).cast("binary")


def _select_word_features(
    sample: DataFrame, n_categories: int, folds: int, limit: int
) -> dict[tuple[int, int], list[int]]:
    """Select the words most over-represented in positive rows, per category and held-out fold."""
    held_out = F.explode(F.array_remove(F.lit(list(range(folds + 1))), F.col("fold")))
    count_cols = ["docs", *(f"positives_{i}" for i in range(n_categories))]
    sums = [F.sum(name).alias(name) for name in count_cols]
    positives = F.posexplode(F.array(*count_cols[1:])).alias("category", "positives")
    indicators = sample.withColumns(
        {name: F.col("labels")[i] for i, name in enumerate(count_cols[1:])}
        | {"docs": F.lit(1)}
    )

    def count_training_docs(df: DataFrame, *keys: str) -> DataFrame:
        by_fold = df.groupBy(*keys, "fold").agg(*sums).withColumn("held_out", held_out)
        return (
            by_fold.groupBy(*keys, "held_out")
            .agg(*sums)
            .filter("docs > 1")
            .select("*", positives)
        )

    model_key = ["category", "held_out"]
    base_rates = count_training_docs(indicators).select(
        *model_key, (F.col("positives") / F.col("docs")).alias("rate")
    )
    excess = (F.col("positives") - F.col("docs") * F.col("rate")) / F.sqrt("docs")
    rank_window = Window.partitionBy(*model_key).orderBy(F.desc("excess"), "word")
    top_words = (
        count_training_docs(indicators.withColumn("word", F.explode("words")), "word")
        .join(F.broadcast(base_rates), model_key)
        .select(*model_key, "word", excess.alias("excess"))
        .filter("excess > 0")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= limit)
    )
    word_lists = top_words.groupBy(*model_key).agg(F.collect_list("word")).collect()
    return {(category, fold): words for category, fold, words in word_lists}


def _build_presence_matrix(
    words: np.ndarray, counts: np.ndarray, vocabulary: np.ndarray
) -> np.ndarray:
    """Build a binary document-term matrix from flattened ``words`` and per-document ``counts``."""
    column = pc.index_in(pa.array(words), pa.array(vocabulary)).fill_null(-1).to_numpy()
    row = np.repeat(np.arange(len(counts)), counts)
    presence = np.zeros((len(counts), len(vocabulary)), bool)
    presence[row[column >= 0], column[column >= 0]] = True
    return presence


def _build_design_matrix(
    presence: np.ndarray, word_indices: np.ndarray, previous_probs: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [presence[:, word_indices], previous_probs, np.ones(len(presence))]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit L2-regularised weights using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + l2_penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    while True:
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (predicted - labels) + l2_penalty * weights
        scaled = features * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + l2_penalty * np.eye(len(weights)), gradient
        )
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if gradient @ step < 1e-4:
            return weights
