"""Test Poisson replication: the distribution, the source proportions and the shuffle order."""

import math
from collections import Counter
from itertools import accumulate, count, pairwise, product

import pytest
from pyspark.sql import functions as F

from gatetally.llm.mixing import mix_sources, poisson_quantile
from gatetally.sources.tables import create_local_df
from tests.llm.support import (
    make_corpus_df,
    make_documents,
    collect_checked_rows,
    with_edge_case_rows,
)


def poisson_pmf(k: int, mean: float) -> float:
    return math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))


def test_quantiles_match_poisson_cdf_including_large_means(spark, work):
    cases = product([1e-9, 0.2, 0.5, 0.9, 1 - 1e-6], [1e-3, 0.7, 1.0, 12.5, 2000.0])
    df = create_local_df(
        spark, [{"p": p, "mean": m} for p, m in cases], "p double, mean double"
    )
    quantiles = df.withColumn("k", poisson_quantile(F.col("p"), F.col("mean")))
    for p, mean, actual in quantiles.collect():
        cdf = accumulate(poisson_pmf(k, mean) for k in count())
        assert actual == next(k for k, total in enumerate(cdf) if total >= p)


def test_mix_matches_source_weights_and_shuffles_deterministically(spark, work):
    sources = ["huge"] * 6 + ["small", None, "unwanted"]
    rows = [
        row | {"source": sources[row["doc_id"] % 9]}
        for row in make_documents(["text"] * 18_000)
    ]
    weights = {"huge": 1, "small": 2, None: 1, "absent": 5}
    docs = make_corpus_df(work, rows, "copy_no")
    mixed = collect_checked_rows(mix_sources(docs, weights, epochs=2 / 3))

    source_counts = Counter(row["source"] for row in mixed)
    assert source_counts == pytest.approx(
        {"huge": 3000, "small": 6000, None: 3000}, rel=0.06
    )
    copy_histogram = Counter(
        Counter(row["doc_id"] for row in mixed if row["source"] == "small").values()
    )
    assert all(
        abs(copy_histogram[k] / 2000 - poisson_pmf(k, 3)) < 0.03 for k in range(1, 12)
    )
    assert len({(row["doc_id"], row["copy_no"]) for row in mixed}) == len(mixed)
    assert sum(a["doc_id"] == b["doc_id"] for a, b in pairwise(mixed)) < 12
    n_ascending_pairs = sum(a["doc_id"] < b["doc_id"] for a, b in pairwise(mixed))
    assert n_ascending_pairs == pytest.approx(6000, rel=0.05)

    assert (
        collect_checked_rows(mix_sources(docs.repartition(7), weights, epochs=2 / 3))
        == mixed
    )
    assert (
        collect_checked_rows(mix_sources(docs, weights, epochs=2 / 3, seed=1)) != mixed
    )


def test_default_weights_scale_with_square_root_of_source_size(spark, work):
    small, large = make_documents(["x" * 99, "x" * 999_999])
    mixed = collect_checked_rows(
        mix_sources(
            make_corpus_df(work, [small | {"source": "small"}, large]), epochs=9
        )
    )
    weights = {row["source"]: row["target_weight"] for row in mixed}
    assert weights == pytest.approx({"small": 1 / 101, "web": 100 / 101})


def test_replicates_edge_case_rows(spark, work):
    rows = with_edge_case_rows([])
    mixed = collect_checked_rows(
        mix_sources(make_corpus_df(work, rows), exponent=1, epochs=30)
    )
    first_copies = [
        (row["doc_id"], row["text"]) for row in mixed if row["copy_no"] == 0
    ]
    assert Counter(first_copies) == Counter(
        (row["doc_id"], row["text"]) for row in rows
    )


def test_mix_is_empty_for_empty_table_or_unmatched_weights(spark, work):
    assert collect_checked_rows(mix_sources(make_corpus_df(work, []))) == []
    assert (
        collect_checked_rows(
            mix_sources(make_corpus_df(work, make_documents(["a"])), {"other": 1})
        )
        == []
    )
