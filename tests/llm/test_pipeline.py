"""Test each pipeline stage on injected cases, and the full pipeline end to end."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from gatetally.llm.tokens import Tokenizer
from tests.llm.brute_force import assert_same_rows
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_corpus_df,
    make_documents,
    generate_text,
    collect_checked_rows,
    stored,
    with_edge_case_rows,
)

STAGES = dict(corpus_pipeline.STAGES)
RESULT_COLUMNS = (
    "kept",
    "n_words",
    "n_removed",
    "component_id",
    "copy_no",
    "shuffle_key",
)

_rng = random.Random(1)
SHARED_PASSAGE = generate_text(_rng, 60)
CLEAN_TEXTS = [generate_text(_rng, 150) for _ in range(60)]
LOW_QUALITY_TEXT = "$$$ ".join(generate_text(_rng, 80).split())
UNIQUE_PREFIXES = [f"{generate_text(_rng, 100)} {name}" for name in ("first", "second")]
INJECTED_TEXTS = [
    LOW_QUALITY_TEXT,
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} more",
    *(f"{prefix}\n{SHARED_PASSAGE}" for prefix in UNIQUE_PREFIXES),
    SHARED_PASSAGE,
]
ROWS = with_edge_case_rows(make_documents(CLEAN_TEXTS + INJECTED_TEXTS))


def run_stage(stage: str, work, rows=ROWS) -> list[dict]:
    docs = make_corpus_df(work, rows, *RESULT_COLUMNS)
    result = STAGES[stage](work.spark, docs, str(work.folder))
    assert result.dtypes == docs.dtypes
    output_rows = collect_checked_rows(result)
    assert all(
        row.pop(name) == "extra" for row in output_rows for name in RESULT_COLUMNS
    )
    return output_rows


def test_quality_rules_drop_low_quality_and_empty_texts(spark, work):
    expected = [
        row
        for row in ROWS
        if len(row["text"] or "") > 50 and row["text"] != LOW_QUALITY_TEXT
    ]
    assert_same_rows(run_stage("quality_rules", work), expected)


def test_jaccard_join_drops_exact_and_near_duplicates(spark, work):
    expected = [row for row in ROWS[:-1] if row["doc_id"] not in (61, 62)]
    assert_same_rows(run_stage("ngram_jaccard_join", work), expected)


def test_substring_dedup_removes_repeated_passages_and_emptied_documents(spark, work):
    rows = ROWS[2:]
    changes = {
        63 + i: {"text": prefix, "n_chars": len(prefix)}
        for i, prefix in enumerate(UNIQUE_PREFIXES)
    }
    expected = [
        row | changes.get(row["doc_id"], {})
        for row in rows[:-2]
        if row["text"] != SHARED_PASSAGE
    ]
    assert_same_rows(run_stage("substring_dedup", work, rows), expected)


def test_source_mixing_upsamples_small_source(spark, work):
    rows = (
        ROWS
        + make_documents(CLEAN_TEXTS * 20)
        + make_documents(CLEAN_TEXTS, source="rare")
    )
    actual = run_stage("source_mixing", work, rows)
    assert all(row in rows for row in actual)
    assert Counter(row["source"] for row in actual)["rare"] > 3 * len(CLEAN_TEXTS)


def test_full_pipeline_outputs_only_clean_text(spark, work):
    stored(work, ROWS, DOCUMENT_SCHEMA, "documents")
    decode = Tokenizer.from_file().encoding().decode
    packed = corpus_pipeline.run(spark, str(work.folder)).collect()
    text_counts = Counter(decode(row.token_ids[:-1]) for row in packed)
    assert text_counts.keys() <= {
        *CLEAN_TEXTS,
        *UNIQUE_PREFIXES,
        *(row["text"] for row in ROWS[-4:]),
    }
    assert len(text_counts) > 30 and max(text_counts.values()) > 1


def test_full_pipeline_handles_empty_corpus(spark, work):
    stored(work, [], DOCUMENT_SCHEMA, "documents")
    assert corpus_pipeline.run(spark, str(work.folder)).collect() == []


@pytest.mark.parametrize("stage", STAGES.values(), ids=STAGES)
def test_each_stage_handles_very_long_texts(spark, work, stage):
    docs = make_corpus_df(
        work,
        make_documents(generate_text(random.Random(seed), 30_000) for seed in range(8)),
    )
    assert stage(spark, docs, str(work.folder)).count() > 0
