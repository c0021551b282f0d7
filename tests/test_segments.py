"""Tests for clustering and silhouette scores against brute-force, in-memory reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tests.comparing import rows_of, select, to_pandas
from tests.deliveries import day
from tillroll.jobs import segments
from tillroll.plans.customers import BEHAVIOUR_FEATURES
from tillroll.plans.sales import order_sales


def load_profiles(data_dir: str) -> pd.DataFrame:
    return select(
        data_dir,
        "SELECT *, signup_date > sale - 30 AS is_new FROM profiles, latest ORDER BY 1",
    )


def standardise_profiles(pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> np.ndarray:
    features = train_pdf[list(BEHAVIOUR_FEATURES)]
    return (
        (pdf[list(BEHAVIOUR_FEATURES)] - features.mean())
        / features.std(ddof=0).replace(0, 1)
    ).to_numpy(float)


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ others.T
        + (others**2).sum(axis=1)
    )
    return np.sqrt(np.where(squared_distances > 1e-12, squared_distances, 0))


def means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    mask = labels == np.unique(labels)[:, None]
    return mask @ points / mask.sum(axis=1, keepdims=True)


def best_kmeans_cost(points: np.ndarray, k: int, n_init: int = 10) -> float:
    costs = []
    for rng in map(np.random.default_rng, range(n_init)):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        for _ in range(40):
            centroids = means(
                points, pairwise_distances(points, centroids).argmin(axis=1)
            )
        costs.append((pairwise_distances(points, centroids).min(axis=1) ** 2).sum())
    return min(costs)


def exact_silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    mask = labels[:, None] == np.unique(labels)
    distance_sums = pairwise_distances(points, points) @ mask
    sizes = np.broadcast_to(mask.sum(axis=0), mask.shape)
    nearest_cluster = np.where(mask, np.inf, distance_sums / sizes).min(axis=1)
    with np.errstate(invalid="ignore"):
        intra_cluster = distance_sums[mask] / (sizes[mask] - 1)
        return np.nan_to_num(
            (nearest_cluster - intra_cluster)
            / np.maximum(intra_cluster, nearest_cluster)
        )


def test_saved_segment_model_scores_new_data_and_identifies_loyal_customers(
    spark, chain, out
):
    for customer_id in range(2, 9):
        chain.customer(customer_id)
    for customer_id in range(1, 9):
        for offset in range(95, 101) if customer_id <= 2 else [40]:
            chain.sale(day(offset), 10.0, customer_id=customer_id)
    segments.customer_segments(spark, chain.write(), out)
    audiences_df = segments.loyal_vs_occasional(spark, chain.write(), f"{out}/models")
    assert rows_of(
        audiences_df,
        "audience",
        "customers",
        "customer_share",
        "spend_ratio",
        "recency_gap_days",
    ) == [
        ("loyal", 2, 0.25, 6.0, -60.0),
        ("occasional", 6, 0.75, 1 / 6, 60.0),
    ]

    chain.customer(9)
    for offset in range(95, 101):
        chain.sale(day(offset), 10.0, customer_id=3)
    migration_df = segments.segment_migration(spark, chain.write(), run_dir=out)
    changed_df = migration_df.where("NOT segment <=> segment_before")
    assert rows_of(
        changed_df, "customer_id", "frequency_before", "segment_before", "segment"
    ) == [
        (3, 1, 1, 0),
        (9, None, None, 1),
    ]
    scored_df = segments.customer_segments(
        spark, chain.write(), models_dir=f"{out}/models"
    )
    assert rows_of(scored_df, "customer_id", "segment") == rows_of(
        migration_df, "customer_id", "segment"
    )


def test_segments_do_not_depend_on_partitioning(spark, small_dir, configured):
    expected = rows_of(segments.customer_segments(spark, small_dir))
    configured(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 150,
        }
    )
    assert rows_of(segments.customer_segments(spark, small_dir)) == expected


def test_cleared_null_tokens_do_not_split_segments(spark, chain):
    chain.customer(2, membership_type="Club", city="N/A")
    result_df = segments.customer_segments(spark, chain.write(), clear_null_tokens=True)
    assert rows_of(result_df, "membership_type", "city", "segment") == [
        (None, "Brill", 0),
        ("Club", None, 0),
    ]


def test_identical_customers_form_one_segment(spark, chain):
    chain.customer(2)
    assert rows_of(segments.customer_segment_summary(spark, chain.write())) == [
        (0, 2, 0.0, 0.0, 999.0)
    ]


@pytest.mark.parametrize(
    ("delivery", "limits", "tolerance"),
    [
        ("medium", {}, 1e-9),
        # Each landmark represents several customers, as it would on a large dataset.
        ("medium", {"segmentation.TIER_LANDMARKS": 300}, 0.02),
        # Tiers are processed in batches, and some contain a single customer.
        ("awkward", {"silhouette.BROADCAST_LANDMARKS": 12}, 1e-9),
    ],
)
def test_tier_silhouettes_match_pairwise_reference(
    request, spark, monkeypatch, delivery, limits, tolerance
):
    for name, value in limits.items():
        monkeypatch.setattr(f"tillroll.models.{name}", value)
    data_dir = request.getfixturevalue(f"{delivery}_dir")
    result_pdf = to_pandas(
        segments.membership_silhouette(spark, data_dir), "tier"
    ).set_index("tier")

    profiles_pdf = load_profiles(data_dir)
    tiers = profiles_pdf["membership_type"].dropna().str.lower().str.strip(" ")
    scores = exact_silhouettes(
        standardise_profiles(profiles_pdf, profiles_pdf)[tiers.index], tiers.to_numpy()
    )
    scores_by_tier = pd.Series(scores).groupby(tiers.to_numpy())
    assert result_pdf["customers"].to_dict() == scores_by_tier.size().to_dict()
    assert result_pdf["silhouette"].to_dict() == pytest.approx(
        scores_by_tier.mean().to_dict(), abs=tolerance
    )


@pytest.mark.parametrize("delivery", ["medium", "awkward"])
def test_two_audience_kmeans_matches_lloyds_algorithm(request, spark, delivery):
    data_dir = request.getfixturevalue(f"{delivery}_dir")
    result_pdf = to_pandas(segments.two_audience_kmeans(spark, data_dir), "customer_id")

    profiles_pdf = load_profiles(data_dir)
    points = standardise_profiles(profiles_pdf, profiles_pdf)
    is_loyal = (points[:, 0] > 0).astype(int)
    for _ in range(300):
        distances = pairwise_distances(points, means(points, is_loyal))
        is_loyal = distances.argmin(axis=1)
    assert list(result_pdf["audience"] == "loyal") == list(is_loyal)
    np.testing.assert_allclose(result_pdf["distance"], distances.min(axis=1), atol=1e-9)


def test_equidistant_customer_keeps_current_cluster(spark, chain):
    # Only order counts differ. The initial centroids are at 2 and 6 orders, so 4 is equidistant from both.
    for customer_id, num_orders in enumerate([1, 1, 4, 6, 6, 6], start=1):
        if customer_id > 1:
            chain.customer(customer_id)
        for _ in range(num_orders):
            chain.sale(day(0), 0.0, quantity=0, customer_id=customer_id)
    assignments = rows_of(
        segments.two_audience_kmeans(spark, chain.write()), "customer_id", "audience"
    )
    assert [audience for _, audience in assignments] == ["occasional"] * 3 + [
        "loyal"
    ] * 3


@pytest.mark.parametrize(
    "job",
    [
        segments.segment_count_search,
        segments.segment_new_customers,
        segments.loyal_vs_occasional,
        segments.membership_silhouette,
        segments.two_audience_kmeans,
    ],
)
def test_jobs_return_no_rows_without_customers(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
