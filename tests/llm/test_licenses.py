"""Test license notice matching against brute-force edit distances over all word spans."""

import random
import re

import pytest

from gatetally.llm.licenses import LicenseNotice, scan_licenses
from tests.llm.brute_force import edit_distance, lower_ascii
from tests.llm.support import (
    make_corpus_df,
    make_documents,
    generate_text,
    collect_checked_rows,
    with_edge_case_rows,
)


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def add_typos(rng: random.Random, phrase: str) -> str:
    for _ in range(rng.randrange(5)):
        pos = rng.choice([0, len(phrase), *range(len(phrase))])
        inserted = rng.choice(["", "x", "é", " ", "e"])
        phrase = phrase[:pos] + inserted + phrase[pos + rng.randrange(2) :]
    return phrase


@pytest.mark.parametrize(
    "phrase", ["all rights reserved", "creative commons attribution"]
)
def test_finds_exactly_the_notices_within_max_edit_distance(spark, work, phrase):
    rng = random.Random(1)
    max_edits = int(0.12 * len(phrase))
    texts = [
        f"{generate_text(rng, i % 3)} {add_typos(rng, phrase)} {generate_text(rng, i % 2)}"
        for i in range(400)
    ]
    actual = collect_checked_rows(
        scan_licenses(
            make_corpus_df(work, make_documents(texts)), [LicenseNotice("it", phrase)]
        )
    )
    for row in actual:
        words = split_normalized_words(row["text"])
        spans = (" ".join(words[a:b]) for b in range(len(words) + 1) for a in range(b))
        candidates = (
            span for span in spans if abs(len(span) - len(phrase)) <= max_edits
        )
        min_distance = min(
            (edit_distance(span, phrase) for span in candidates), default=max_edits + 1
        )
        assert [match["edits"] for match in row["notices"]] == [min_distance] * (
            min_distance <= max_edits
        ), row
        for match in row["notices"]:
            matched_text = " ".join(
                split_normalized_words(row["text"][match["start"] : match["end"]])
            )
            assert edit_distance(matched_text, phrase) == min_distance
            assert row["score"] == pytest.approx(1 - min_distance / len(phrase))
    assert len({row["score"] for row in actual}) == max_edits + 2


def test_reports_match_positions_and_labels_with_edge_case_rows(spark, work):
    texts = [
        "\U0001f600 é: CC-BY cc_by\n(CC  BY-NC 4.0)",
        "acc by, cc bye, ccé by",
        "word " * 200_000 + "All Rights\r\nReserved",
    ]
    rows = with_edge_case_rows(make_documents(texts))
    actual = collect_checked_rows(
        scan_licenses(make_corpus_df(work, rows, "labels", "score"))
    )
    assert len(actual) == len(rows)
    assert all(
        row["n_words"] == len(split_normalized_words(row["text"])) for row in actual
    )
    matched_docs = {
        r["doc_id"]: r for r in actual if r["notices"] or r["labels"] or r["score"]
    }
    matches = {
        doc_id: [
            (m["word"], row["text"][m["start"] : m["end"]]) for m in row["notices"]
        ]
        for doc_id, row in matched_docs.items()
    }
    assert matches == {
        0: [(2, "CC-BY"), (4, "cc_by"), (6, "CC  BY"), (6, "CC  BY-NC")],
        2: [(200_000, "All Rights\r\nReserved")],
    }
    assert matched_docs[0]["labels"] == ["cc-by", "cc-by-nc"]


def test_exact_matches_may_overlap(spark, work):
    docs = make_corpus_df(work, make_documents(["mine mine mine"]))
    [row] = collect_checked_rows(scan_licenses(docs, [LicenseNotice("m", "mine mine")]))
    assert [match["word"] for match in row["notices"]] == [0, 1]


def test_empty_table_has_no_notices(spark, work):
    assert collect_checked_rows(scan_licenses(make_corpus_df(work, []))) == []
