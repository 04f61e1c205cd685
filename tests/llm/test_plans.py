"""Test the plans against SQL or Python references, on a sample corpus and edge-case rows."""

import hashlib
import math
import random
import zlib
from itertools import compress
from operator import not_

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gatetally.llm import plans
from tests.llm.brute_force import (
    assert_same_rows,
    mark_repeated_windows,
    mask_to_spans,
    compute_text_statistics,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    stored,
)
from tests.support import get_sample_folder


def read_sample_table(name: str, scale: str = "sf0.001") -> pa.Table:
    return pq.read_table(f"{get_sample_folder(scale)}/{name}.parquet")


def write_folder(work) -> list[dict]:
    """Write the smallest sample plus edge-case rows to ``work.folder`` and return the documents."""
    passage = generate_text(random.Random(1), 100)
    texts = [
        *EDGE_CASE_TEXTS,
        f"\n a\x0b{passage}  b ",
        f"CC BY: {passage}\x1f General Public License",
    ]
    edge_case_rows = [
        row | {"doc_id": row["doc_id"] + 5000}
        for row in make_documents(texts, source=None)
    ]
    rows = read_sample_table("documents").to_pylist() + edge_case_rows
    stored(work, rows, DOCUMENT_SCHEMA, "documents")
    vectors = read_sample_table("embeddings")
    invalid_vectors = [None, [None] * 64, [math.nan] * 64]
    edge_case_rows = [
        {"vec_id": 5000 + 100 * i, "embedding": vector}
        for i, vector in enumerate(invalid_vectors)
    ]
    stored(work, vectors.to_pylist() + edge_case_rows, vectors.schema, "embeddings")
    return rows


def result(plan, work, folder=None) -> list[dict]:
    return plan(work.spark, folder or str(work.folder)).toArrow().to_pylist()


@pytest.mark.parametrize(
    "plan", [plans.near_duplicates, plans.repeated_passages, plans.nearest_vectors]
)
def test_plan_matches_reference_sql(spark, work, plan):
    write_folder(work)
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(work.path(f"{name}.parquet/*")).create_view(name)
        expected = pa.table(
            connection.sql(getattr(plans, f"{plan.__name__.upper()}_SQL"))
        )
    assert_same_rows(result(plan, work), expected.to_pylist())


def test_repeated_bytes_match_brute_force(spark, work):
    rows = write_folder(work)
    texts = [(row["text"] or "").encode() for row in rows]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(text),
            "n_removed": sum(mask),
            "n_spans": len(mask_to_spans(mask)),
            "kept_sha256": hashlib.sha256(
                bytes(compress(text, map(not_, mask)))
            ).hexdigest(),
        }
        for row, text, mask in zip(rows, texts, mark_repeated_windows(texts, 400))
    ]
    assert_same_rows(result(plans.repeated_bytes, work), expected)


def test_license_report_counts_exact_matches(spark, work):
    rows = write_folder(work)
    report = {row["doc_id"]: row for row in result(plans.license_report, work)}
    assert len(report) == len(rows)
    null_text_stats, licensed_stats = (
        tuple(report[doc_id].values())[1:-1] for doc_id in (5000, 5006)
    )
    assert null_text_stats == (0, 0, None, None, "", "", 0)
    assert licensed_stats == (105, 2, 0, 102, "cc-by,gpl", "cc-by,gpl", 1)


def test_shard_manifest_matches_stored_texts(spark, work):
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in write_folder(work)}
    actual = result(plans.shard_manifest, work)
    expected = [
        {
            "doc_id": doc_id,
            "size": len(text) + 8,
            "text_crc32": zlib.crc32(text),
            "law": "rows",
        }
        for doc_id, text in texts.items()
    ]
    assert_same_rows(actual, expected)
    assert sorted(24 * row["slot"] + row["shard"] for row in actual) == list(
        range(len(texts))
    )


def test_quality_verdicts_agree_with_held_out_labels(spark, work):
    actual = result(plans.quality_verdicts, work, get_sample_folder())
    rows = read_sample_table("documents", "sf0.01").to_pylist()
    assert_same_rows(
        actual,
        [
            {"doc_id": row["doc_id"]} | compute_text_statistics(row["text"])
            for row in rows
        ],
    )
    labels = read_sample_table("labels", "sf0.01").to_pylist()
    quality_by_id = {row["doc_id"]: row["quality"] for row in labels}
    base_passed = [row for row in actual if not row["base_failed"]]
    bad_kept, good_kept = (
        [r["kept"] for r in base_passed if quality_by_id.get(r["doc_id"]) == q]
        for q in (0, 1)
    )
    assert sum(good_kept) >= 0.98 * len(good_kept) and sum(bad_kept) <= 0.05 * len(
        bad_kept
    )


@pytest.mark.parametrize("plan", [plans.toxicity_scores, plans.training_batches])
def test_result_includes_every_document(spark, work, plan):
    doc_ids = {
        row["doc_id"] for row in result(plan, work, get_sample_folder("sf0.001"))
    }
    assert doc_ids == set(read_sample_table("documents")["doc_id"].to_pylist())
