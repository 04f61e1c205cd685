"""Test text statistics against plain Python, and robust estimates against NumPy and known outliers."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gatetally.llm.quality import evaluate_quality
from gatetally.llm.robust import (
    MinimumCovarianceDeterminant,
    chi_square_cdf,
    chi_square_quantile,
)
from tests.llm.brute_force import assert_same_rows, compute_text_statistics
from tests.llm.support import (
    make_corpus_df,
    make_documents,
    generate_text,
    collect_checked_rows,
    stored,
    with_edge_case_rows,
    words,
)


def test_chi_square_quantiles_match_reference_tables():
    actual = [
        chi_square_quantile(*case)
        for case in [(0.95, 1), (0.5, 2), (0.975, 5), (0.9999, 5)]
    ]
    assert actual == pytest.approx([3.841, 1.386, 12.833, 25.745], abs=1e-3)


def reweighted_estimate(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the reweighted MCD estimate using exact-sort concentration steps from random starts."""

    def estimate(subset, support_fraction):
        consistency_factor = support_fraction / chi_square_cdf(
            chi_square_quantile(support_fraction, 2), 4
        )
        return subset.mean(axis=0), consistency_factor * np.cov(subset.T, bias=True)

    def squared_mahalanobis(center, covariance):
        return ((points - center) @ np.linalg.inv(covariance) * (points - center)).sum(
            axis=1
        )

    fits = []
    for seed in range(30):
        fit = estimate(np.random.default_rng(seed).permutation(points)[:4], 0.75)
        for _ in range(30):
            fit = estimate(
                points[squared_mahalanobis(*fit).argsort()[: len(points) * 3 // 4]],
                0.75,
            )
        fits.append(fit)
    best_fit = min(fits, key=lambda fit: np.linalg.det(fit[1]))
    return estimate(
        points[squared_mahalanobis(*best_fit) <= chi_square_quantile(0.975, 2)], 0.975
    )


def test_estimates_are_robust_to_20_percent_outliers_per_scope(spark, work):
    rng = np.random.default_rng(1)
    samples = {
        scope: np.concatenate(
            [
                rng.multivariate_normal(
                    [scope, 0], [[1, 0.9 * sign], [0.9 * sign, 1]], 1600
                ),
                rng.normal([scope + 2, -2 * sign], 0.3, (400, 2)),
            ]
        )
        for scope, sign in [(0, 1), (50, -1)]
    }
    rows = [
        {"scope": scope, "x": x, "y": y}
        for scope, sample in samples.items()
        for x, y in sample
    ]
    schema = pa.schema({"scope": pa.int64(), "x": pa.float64(), "y": pa.float64()})
    points = stored(work, [*rows, {"scope": 9, "x": 0, "y": 0}], schema)
    fits = (
        MinimumCovarianceDeterminant({"x": 0.01, "y": 0.01})
        .fit(points, min_points=2)
        .collect()
    )

    assert {fit.scope for fit in fits} == set(samples)
    for fit in fits:
        center, covariance = reweighted_estimate(samples[fit.scope])
        assert center == pytest.approx([fit.scope, 0], abs=0.1)
        assert fit.center == pytest.approx(center, abs=0.02)
        precision = np.reshape(fit.precision, (2, 2))
        assert np.linalg.inv(precision) == pytest.approx(covariance, abs=0.03)


def test_statistics_and_base_rules_match_python_reference(spark, work):
    rng = random.Random(2)
    phrase = generate_text(rng, 15)
    texts = [
        *("x " * count for count in (7, 8, 9, 19, 20)),
        *(generate_text(rng, count) for count in (19, 20, 40_000)),
        *(f"{phrase} A {generate_text(rng, count)} B {phrase}" for count in (67, 68)),
        "a b\n\n \na b\na b\r\n \n<#*$%&|> !\n" + generate_text(rng, 30),
        *("".join(rng.choices(["x ", "y\n", "x\t"], k=60)) for _ in range(10)),
    ]
    rows = with_edge_case_rows(make_documents(texts))
    quality_df = evaluate_quality(make_corpus_df(work, rows, "kept", "n_words"))
    assert "Python" not in quality_df._jdf.queryExecution().executedPlan().toString()
    actual = collect_checked_rows(quality_df)
    assert_same_rows(
        actual, [row | compute_text_statistics(row["text"]) for row in rows]
    )
    # There are too few documents to fit an estimate, so only the base rules apply.
    assert all(
        row["kept"] != row["base_failed"] and row["distance"] is None for row in actual
    )


def test_quality_is_evaluated_per_source_and_unaffected_by_duplicates(spark, work):
    rng = random.Random(3)

    def make_text(kind: str) -> str:
        tokens = words(rng, rng.randrange(60, 400))
        return {
            "prose": " ".join(tokens),
            "table": " | ".join(tokens),
            "shout": "!! ".join(tokens).upper(),
            "stutter": "".join(
                f"{word} " * 7 for word in list(dict.fromkeys(tokens))[:8]
            ),
        }[kind]

    cases = [
        *[("news", "prose", True)] * 120,
        *[
            ("news", "table", False),
            ("news", "shout", False),
            ("news", "stutter", False),
        ]
        * 10,
        *[("sheets", "table", True)] * 40,
        *[("sheets", "prose", False)] * 3,
        (None, "prose", True),
        ("tiny", "shout", False),
    ]
    rows = [
        row | {"source": source, "kept": should_keep}
        for row, (source, _, should_keep) in zip(
            make_documents(make_text(kind) for _, kind, _ in cases), cases
        )
    ]
    rows += [rows[121] | {"doc_id": 1000 + i} for i in range(900)]
    assert_same_rows(
        collect_checked_rows(evaluate_quality(make_corpus_df(work, rows))), rows
    )


def test_empty_table_has_no_quality_results(spark, work):
    assert collect_checked_rows(evaluate_quality(make_corpus_df(work, []))) == []
