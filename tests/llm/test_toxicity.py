"""Test the toxicity classifier chain on held-out documents. All abusive text is synthetic."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gatetally.llm import toxicity
from gatetally.llm.plans import read_table
from gatetally.llm.toxicity import (
    sample_labelled_documents,
    score_toxicity,
    train_chain,
)
from tests.llm.support import (
    make_corpus_df,
    make_documents,
    generate_text,
    collect_checked_rows,
    stored,
    with_edge_case_rows,
)
from tests.support import get_sample_folder


def make_labels_df(work, rows, *categories):
    return stored(
        work, rows, pa.schema(dict.fromkeys(["doc_id", *categories], pa.int64()))
    )


def test_predicts_categories_for_unseen_and_edge_case_documents(spark, work):
    rng = random.Random(1)
    category_keywords = {
        "insult": ["Numbskull!", "dolt,", "ÖDLING"],
        "threat": ["thrash", "(clobber)"],
    }
    rows = make_documents(
        generate_text(rng, rng.randrange(20, 200)) for _ in range(900)
    )
    rows[-1]["text"] = generate_text(rng, 50) + " the" * 100_000
    for row in rows:
        for category, keywords in category_keywords.items():
            row[category] = int(rng.random() < 0.2 or row is rows[-1])
            row["text"] += f" {rng.choice(keywords)}" * row[category]
    docs_df = make_corpus_df(work, with_edge_case_rows(rows), "categories", "p_insult")
    dirty_labels = [
        {"doc_id": None, "insult": 1, "threat": 1},
        {"doc_id": 700},
        rows[5],
    ]
    labels_df = make_labels_df(work, rows[2:600] + dirty_labels, *category_keywords)

    train_df = sample_labelled_documents(docs_df, labels_df, max_rows=500)
    assert train_df.count() == 500
    actual = collect_checked_rows(
        score_toxicity(docs_df, train_chain(train_df, list(category_keywords)))
    )
    expected = {
        row["text"]: [name for name in category_keywords if row[name]] for row in rows
    }
    assert len(actual) == docs_df.count()
    assert [row["categories"] for row in actual] == [
        expected.get(row["text"], []) for row in actual
    ]


def test_chain_relies_only_on_upstream_predictions_that_generalise(spark, work):
    rng = random.Random(2)
    # Each "pairN" token appears in two documents, enough to overfit their random labels.
    rows = make_documents(f"pair{i // 2} pair{(i + 1) // 2 + 1000}" for i in range(600))
    for row in rows:
        row["noise"] = row["same_noise"] = int(rng.random() < 0.5)
        row["cued"] = row["same_cued"] = int(rng.random() < 0.5)
        row["text"] += f" cue{rng.randrange(20)}" * row["cued"]
    categories = ["noise", "same_noise", "cued", "same_cued"]
    train_df = sample_labelled_documents(
        make_corpus_df(work, rows), make_labels_df(work, rows, *categories)
    )
    models = train_chain(train_df, categories).links
    noise_weight = models[1].weights[-2]
    signal_weight = models[3].weights[-2]
    assert signal_weight > 5 and noise_weight < 1


def test_predicts_held_out_labels_in_sample_corpus(spark, work):
    folder = get_sample_folder("sf0.1")
    docs_df, labels_df = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    train_df = sample_labelled_documents(
        docs_df, labels_df.filter(~is_held_out).select("doc_id", "toxic")
    )
    categories = [*toxicity.CATEGORY_KEYWORDS, toxicity.OTHER_ABUSE, "toxic"]
    chain = train_chain(toxicity.with_keyword_categories(train_df), categories)
    scored_df = score_toxicity(
        docs_df.join(labels_df.filter(is_held_out), "doc_id"), chain
    )
    y_true, y_pred = np.array(scored_df.select("toxic", "p_toxic").collect()).T > 0.5
    # Some toxic documents have no abusive word, or only one that is rare in the 3,000 labelled rows.
    assert y_pred[y_true].mean() > 0.85 and y_pred[~y_true].mean() < 0.005


def test_empty_training_set_flags_nothing_and_empty_input_returns_no_rows(spark, work):
    empty_df = make_corpus_df(work, [])
    chain = train_chain(
        sample_labelled_documents(empty_df, make_labels_df(work, [], "a", "b")),
        ["a", "b"],
    )
    assert collect_checked_rows(score_toxicity(empty_df, chain)) == []
    [row] = collect_checked_rows(
        score_toxicity(make_corpus_df(work, make_documents(["any text"])), chain)
    )
    assert (row["p_a"], row["p_b"], row["categories"]) == (0.5, 0.5, [])
