"""Tests for estimates and models with no SQL equivalent, checking error bounds against exact computations."""

import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest

from tests.odd_feeds import EdgeCaseFeedGenerator
from tests.support import collect_sorted_rows, run_sql, get_sample_dir, write_feeds
from tieout.plans import history, nav_checks, sql

DAYS = [date(2025, 3, 3) + timedelta(day) for day in range(8)]


@pytest.fixture(scope="module", params=["sample", "odd"])
def data(request, tmp_path_factory):
    if request.param == "sample":
        return get_sample_dir("sf0.01")
    return write_feeds(
        tmp_path_factory.mktemp("odd"), **EdgeCaseFeedGenerator(seed=4).feeds()
    )


@pytest.fixture(scope="module")
def recon(data):
    return run_sql(sql.load_query("reconcile_backfill"), data).to_pandas()


def test_break_size_quantiles_are_within_one_percent_rank_error(spark, data, recon):
    groups = dict(
        list(recon[~recon.mv_reconciled].groupby(["snapshot_date", "category"]).mv_diff)
    )
    for day, category, break_count, *estimates in collect_sorted_rows(
        history.approx_break_size_quantiles(spark, data)
    ):
        sizes = groups.pop((day, category))
        assert break_count == len(sizes)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in sizes.values
            assert (sizes < estimate).mean() <= quantile + 0.01 and (
                sizes <= estimate
            ).mean() >= quantile - 0.01
    assert not groups


@pytest.mark.parametrize("share", [0.001, 0.1])
def test_frequent_security_counts_are_within_error_bounds(spark, data, recon, share):
    exact_counts = recon[
        ~(recon.units_reconciled & recon.mv_reconciled)
    ].security_id.value_counts()
    threshold = share * exact_counts.sum()
    heavy_hitters = collect_sorted_rows(
        history.approx_frequent_break_securities(spark, data, share=share)
    )
    assert set(exact_counts[exact_counts >= threshold].index) <= {
        security for security, _, _ in heavy_hitters
    }
    for security, approx_count, total in heavy_hitters:
        assert total == exact_counts.sum() and exact_counts[security] >= threshold / 2
        assert abs(approx_count - exact_counts[security]) <= threshold / 2


@pytest.mark.parametrize(
    "job",
    [
        history.approx_frequent_break_securities,
        history.cluster_break_profiles,
        history.predict_break_clearance,
    ],
)
def test_empty_history_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_feeds(tmp_path)).isEmpty()


def test_money_weighted_return_finds_root_when_bracketed(spark, data):
    nav_pdf = (
        run_sql(sql.load_query("clean_nav_history"), data)
        .to_pandas()
        .sort_values("nav_date")
    )
    histories = {
        entity: rows
        for entity, rows in nav_pdf.groupby(
            ["environment", "entity_level", "entity_key"]
        )
        if len(rows) > 1
    }

    def compute_residual(rows, rate):
        cash_flows = [
            rows.market_value_eop.iloc[0],
            *rows.net_deposits.iloc[1:].fillna(0),
        ]
        years_to_end = [
            (rows.nav_date.iloc[-1] - day).days / 365 for day in rows.nav_date
        ]
        return (
            sum(
                amount * (1 + rate) ** years
                for amount, years in zip(cash_flows, years_to_end)
            )
            - rows.market_value_eop.iloc[-1]
        )

    for *entity, first_date, last_date, solved, rate in collect_sorted_rows(
        nav_checks.money_weighted_return(spark, data)
    ):
        rows = histories.pop(tuple(entity))
        assert (first_date, last_date) == (rows.nav_date.min(), rows.nav_date.max())
        assert solved == (
            compute_residual(rows, -0.99) * compute_residual(rows, 10) < 0
        )
        assert (
            compute_residual(rows, rate - 1e-7) * compute_residual(rows, rate + 1e-7)
            <= 0
            if solved
            else rate is None
        )
    assert not histories


def test_clustering_assigns_nearest_centroid_with_low_inertia(spark, data, recon):
    clusters_pdf = (
        history.cluster_break_profiles(spark, data)
        .toPandas()
        .set_index("account_id")
        .sort_index()
    )
    features = clusters_pdf[["units_rate", "mv_rate", "price_rate"]]
    break_flags = ~recon.set_index("account_id")[
        ["units_reconciled", "mv_reconciled", "price_reconciled"]
    ]
    expected_rates = break_flags.groupby(level=0).mean()
    assert list(features.index) == list(expected_rates.index) and np.allclose(
        features, expected_rates
    )
    assert set(clusters_pdf.cluster_id) <= set(range(5))

    centroids = features.groupby(clusters_pdf.cluster_id).mean()
    assigned_sq_dist = (
        (features.values - centroids.loc[clusters_pdf.cluster_id].values) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((features.values[:, None] - centroids.values) ** 2).sum(axis=2).min(axis=1)
    )
    assert (assigned_sq_dist <= nearest_sq_dist).mean() >= 0.95
    assert (
        assigned_sq_dist.sum() <= 0.4 * ((features - features.mean()) ** 2).values.sum()
    )


def write_feeds_with_breaks(data_dir, breaks):
    """Write feeds in which only the given (day, account) pairs have a break: a custodian lot missing from the book."""
    lots = [(day, day, account, "S", 1.0) for day, account in breaks] + [
        (day,) for day in DAYS
    ]
    return write_feeds(data_dir, custodian_lots=lots)


@pytest.fixture(scope="module")
def breaks_that_harden():
    """Generate synthetic breaks where most new ones clear by the next day and older ones rarely do."""
    rng, breaks = random.Random(0), []
    for account in map(str, range(1500)):
        age = 0
        for day in DAYS:
            age = age + 1 if rng.random() < (0.3, 0.25, 0.9)[min(age, 2)] else 0
            breaks += [(day, account)] * (age > 0)
    return breaks


def test_clearance_model_beats_base_rate_without_label_leakage(
    spark, tmp_path, out, breaks_that_harden
):
    data_dir = write_feeds_with_breaks(tmp_path / "feeds", breaks_that_harden)
    held_out_pdf = (
        history.predict_break_clearance(spark, data_dir, output_dir=out)
        .toPandas()
        .sort_values("account_id")
    )
    open_break_accounts = [
        account for day, account in breaks_that_harden if day == DAYS[-1]
    ]
    assert (
        held_out_pdf.cleared != held_out_pdf.account_id.isin(open_break_accounts)
    ).all()
    assert (
        (held_out_pdf.clear_probability - held_out_pdf.cleared) ** 2
    ).mean() < 0.8 * held_out_pdf.cleared.var()

    all_cleared_dir = write_feeds_with_breaks(
        tmp_path / "other", [row for row in breaks_that_harden if row[0] != DAYS[-1]]
    )
    all_cleared_pdf = (
        history.predict_break_clearance(spark, all_cleared_dir)
        .toPandas()
        .sort_values("account_id")
    )
    assert all_cleared_pdf.cleared.all() and np.allclose(
        all_cleared_pdf.clear_probability, held_out_pdf.clear_probability
    )

    scored_df = history.score_open_breaks(spark, data_dir, output_dir=out)
    assert scored_df.count() == len(open_break_accounts)
    scored_pdf = scored_df.toPandas()
    is_old = scored_pdf.account_id.isin(
        [account for day, account in breaks_that_harden if day == DAYS[-2]]
    )
    assert (
        scored_pdf.clear_probability[is_old].max()
        < scored_pdf.clear_probability[~is_old].min()
    )
    assert list(scored_pdf.clear_probability.groupby(is_old).mean()) == pytest.approx(
        [0.75, 0.1], abs=0.1
    )
    assert len(list(Path(out).glob("clearance_model/rev=*"))) == 1


def test_clear_probability_defaults_to_half_without_training_data(spark, tmp_path):
    data_dir = write_feeds_with_breaks(tmp_path, [(DAYS[-2], "A")])
    assert collect_sorted_rows(history.predict_break_clearance(spark, data_dir)) == [
        ("A", "S", True, 0.5)
    ]
