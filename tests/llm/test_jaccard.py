"""Test the grouped prefix join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gatetally.llm import jaccard
from gatetally.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_components,
    similarity_join,
)
from gatetally.llm.storage import materialise_table
from tests.llm import brute_force
from tests.llm.brute_force import assert_same_rows, find_connected_components
from tests.llm.support import (
    make_corpus_df,
    make_documents,
    generate_text,
    collect_checked_rows,
    with_edge_case_rows,
    words,
)


def apply_random_edits(
    rng: random.Random, tokens: list[str], n_edits: int
) -> list[str]:
    tokens = list(tokens)
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randrange(3)] = words(rng, rng.randrange(3))
    return tokens


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate star and chain clusters near the threshold, short texts and a shared passage."""
    texts = []
    for size in (30, 80, 200):
        base = chained = words(rng, size)
        for _ in range(25):
            chained = apply_random_edits(rng, chained, rng.randrange(size // 40 + 2))
            texts += [
                chained,
                apply_random_edits(rng, base, rng.randrange(size // 25 + 2)),
            ]
    passage = words(rng, 100)
    texts += [passage + words(rng, rng.randrange(25)) for _ in range(30)]
    long_text = words(rng, 60_000)
    texts += [long_text, apply_random_edits(rng, long_text, 500)]
    return [" ".join(text) for text in texts] + [
        "One",
        "one\ttwo",
        "ONE  two",
        "é",
        "É",
        "",
        None,
    ]


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (5, "0.8")])
def test_components_match_brute_force(spark, work, width, threshold):
    rows = with_edge_case_rows(
        make_documents(generate_near_duplicates(random.Random(width)))
    )
    actual = near_duplicate_components(
        make_corpus_df(work, rows, "component_id"), width, float(threshold)
    )
    assert_same_rows(
        collect_checked_rows(actual), find_connected_components(rows, width, threshold)
    )


def test_finds_links_between_non_leaders_with_small_vocabulary(spark, work):
    rng = random.Random(6)
    sets = (
        rng.sample("abcdefghijklmnopqrst", rng.randrange(4, 12)) for _ in range(300)
    )
    rows = make_documents(map(" ".join, sets))
    expected = find_connected_components(rows, 1, "0.7")
    assert 100 < len({row["component_id"] for row in expected}) < 280
    assert_same_rows(
        collect_checked_rows(
            near_duplicate_components(make_corpus_df(work, rows), 1, 0.7)
        ),
        expected,
    )


def test_links_and_link_counts_match_brute_force(spark, work):
    rng = random.Random(9)
    texts = generate_near_duplicates(rng)
    base = generate_text(rng, 120)
    large_group = [f"{base} ending{i}" for i in range(2 * jaccard.SETS_PER_PART + 20)]
    rows = with_edge_case_rows(make_documents(texts + texts[:40] + large_group))
    rows.append(rows[0] | {"doc_id": None, "text": base})
    members, links = similarity_join(make_corpus_df(work, rows, "class_id", "n_links"))
    expected_members, expected_links = brute_force.similarity_join(rows, 5, "0.8")
    assert_same_rows(collect_checked_rows(members), expected_members)
    assert_same_rows(links.toArrow().to_pylist(), expected_links)


def test_empty_table_has_no_links(spark, work):
    members, links = similarity_join(make_corpus_df(work, []))
    assert collect_checked_rows(members) == links.collect() == []


def test_similarity_threshold_is_inclusive(spark, work):
    sizes = [("a", 17), ("a", 20), ("b", 16), ("b", 19)]
    texts = [" ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in sizes]
    actual = collect_checked_rows(
        near_duplicate_components(make_corpus_df(work, make_documents(texts)), 1, 0.85)
    )
    assert sorted(row["component_id"] for row in actual) == [0, 0, 2, 3]


def test_deduplication_keeps_one_row_per_component(spark, work):
    rng = random.Random(7)
    base = generate_text(rng, 200)
    rows = with_edge_case_rows(
        make_documents([f"{base} end", generate_text(rng, 50), base, base.upper()])
    )
    expected = [row for row in rows[:-1] if row["doc_id"] != 2]
    assert_same_rows(
        collect_checked_rows(drop_near_duplicates(make_corpus_df(work, rows))), expected
    )


def test_empty_table_has_no_components(spark, work):
    assert (
        collect_checked_rows(near_duplicate_components(make_corpus_df(work, []))) == []
    )


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, work, monkeypatch):
    pair_counts = []
    original_verified = jaccard._verified

    def verified_spy(pairs, *args):
        if pairs.sparkSession is spark:
            pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verified_spy)
    rng = random.Random(8)
    base = words(rng, 300)
    rows = make_documents(
        " ".join(apply_random_edits(rng, base, i % 3)) for i in range(1500)
    )
    actual = collect_checked_rows(near_duplicate_components(make_corpus_df(work, rows)))
    assert {row["component_id"] for row in actual} == {0}
    assert 0 < sum(pair_counts) < 5 * len(rows)


@pytest.mark.parametrize("pair", [("0L as a", "id as b"), ("id as a", "0L as b")])
def test_skewed_leader_comparisons_are_spread_across_tasks(spark, work, pair):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = spark.range(400_000)
    sets = ids.selectExpr("id as set_id", "2L as size", "array(-1L, id) as shingles")
    pairs = materialise_table(ids.selectExpr(*pair))
    links = jaccard._verified(pairs, sets, jaccard._Similarity(Fraction(1, 3)))
    partition_sizes = [
        row["count"] for row in links.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 150_000
