"""Tests for the ML models: holdout accuracy, no leakage of future data, and small or edge-case inputs."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.shop import Shop
from tests.support import collect_dicts, run_sql_definition
from tillbook import Books, Folder, jobs

LAST_KNOWN_DAY = date(2026, 6, 16)


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


def load_sales(source: str) -> list[dict]:
    return [
        row
        for row in run_sql_definition("submitted_invoices", source).to_pylist()
        if not row["returned"]
    ]


def index_by_key(rows, value_column: str, *key_columns: str) -> dict:
    return {
        tuple(row[column] for column in key_columns): row[value_column] for row in rows
    }


class TestForecast:
    @staticmethod
    def daily_sales(source: str) -> Counter:
        daily_totals = Counter()
        for sale in load_sales(source):
            daily_totals[sale["pos_profile"], sale["business_date"]] += sale["total"]
        return daily_totals

    @pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
    def test_outperforms_seasonal_naive_baseline(self, spark, data_dir, scale):
        daily_totals = self.daily_sales(str(data_dir / scale))
        model_error = naive_error = 0
        for row in collect_dicts(
            jobs.branch_sales_forecast(spark, str(data_dir / scale))
        ):
            weeks_ahead = math.ceil((row["business_date"] - LAST_KNOWN_DAY).days / 7)
            naive_forecast = daily_totals[
                row["branch"], row["business_date"] - timedelta(weeks=weeks_ahead)
            ]
            assert row["actual"] == daily_totals[row["branch"], row["business_date"]]
            model_error += abs(row["forecast"] - float(row["actual"]))
            naive_error += abs(float(naive_forecast - row["actual"]))
        assert 0 < model_error < 0.9 * naive_error

    def test_ignores_future_invoices(self, spark, sample):
        books = Books(spark, Folder(sample))
        history_df = books.table("invoices").where(
            "concat(posting_date, ' ', posting_time) < '2026-06-17 04:00:00'"
        )
        with_future, without_future = (
            index_by_key(
                collect_dicts(jobs.branch_sales_forecast(spark, source)),
                "forecast",
                "branch",
                "business_date",
            )
            for source in (books, books.replacing(invoices=history_df.repartition(5)))
        )
        assert with_future == without_future

    def test_covers_every_branch_with_sales_history(self, spark, messy, messy_source):
        rows = collect_dicts(jobs.branch_sales_forecast(spark, messy_source))
        assert Counter(row["branch"] for row in rows) == {
            branch["name"]: 14
            for branch in messy["branches"]
            if branch["name"] != "Idle"
        }
        assert all(
            math.isfinite(row["forecast"]) and row["forecast"] >= 0 for row in rows
        )

    def test_steady_new_closed_and_unopened_branches(self, spark, tmp_path):
        shop = Shop(["steady", "new", "closed", "ancient", "unopened"])
        offsets_by_branch = {
            "steady": range(70),
            "new": [0],
            "closed": range(30, 70),
            "ancient": [900],
            "unopened": [-1],
        }
        for branch, offsets in offsets_by_branch.items():
            for days_ago in offsets:
                shop.invoice(
                    f"{branch}{days_ago}",
                    100,
                    pos_profile=branch,
                    posting_date=LAST_KNOWN_DAY - timedelta(days_ago),
                )
        rows = collect_dicts(jobs.branch_sales_forecast(spark, shop.write(tmp_path)))
        assert Counter((row["branch"], row["forecast"]) for row in rows) == {
            ("steady", 100): 14,
            ("new", 100): 14,
            ("closed", 0): 14,
            ("ancient", 0): 14,
        }

    def test_is_robust_to_a_single_outlier(self, spark, tmp_path):
        shop = Shop().invoice(
            "banquet", 1_000_000, posting_date=LAST_KNOWN_DAY - timedelta(20)
        )
        for days_ago in range(140):
            shop.invoice(
                f"I{days_ago}", 100, posting_date=LAST_KNOWN_DAY - timedelta(days_ago)
            )
        rows = collect_dicts(jobs.branch_sales_forecast(spark, shop.write(tmp_path)))
        assert [row["forecast"] for row in rows] == pytest.approx([100] * 14, rel=0.25)

    def test_training_includes_data_older_than_one_year(self, spark, tmp_path):
        """Only data over a year old has a weekly peak. A very old outlier date must not add years of zero-sales days."""
        shop = Shop().invoice(
            "stray", 100, posting_date=LAST_KNOWN_DAY - timedelta(9000)
        )
        for days_ago in range(728):
            total = 160 if days_ago > 364 and days_ago % 7 == 0 else 100
            shop.invoice(
                f"I{days_ago}", total, posting_date=LAST_KNOWN_DAY - timedelta(days_ago)
            )
        rows = collect_dicts(
            jobs.branch_sales_forecast(spark, shop.write(tmp_path)).orderBy(
                "business_date"
            )
        )
        assert rows[6]["forecast"] > 1.15 * rows[5]["forecast"]
        assert sum(row["forecast"] for row in rows) == pytest.approx(1400, rel=0.1)


class TestRepayment:
    @pytest.fixture(scope="class")
    @staticmethod
    def scored(spark, sample) -> list[dict]:
        return collect_dicts(jobs.credit_repayment_model(spark, sample))

    def test_ranks_late_repayments_above_on_time_repayments(self, scored):
        ranks = pd.Series([row["late_probability"] for row in scored]).rank()
        is_late = np.array([row["is_late"] for row in scored])
        roc_auc = (ranks[is_late].mean() - (is_late.sum() + 1) / 2) / (~is_late).sum()
        assert len(scored) > 300
        assert roc_auc > 0.7

    def test_ignores_payment_entries_after_the_sale(self, spark, sample, scored):
        books = Books(spark, Folder(sample))
        history_df = books.table("payment_entries").where("posting_date < '2026-05-01'")
        without_future = collect_dicts(
            jobs.credit_repayment_model(
                spark, books.replacing(payment_entries=history_df)
            )
        )
        with_future, without_future = (
            index_by_key(rows, "late_probability", "invoice", "debt")
            for rows in (scored, without_future)
        )
        common_keys = with_future.keys() & without_future.keys()
        assert len(common_keys) > 300
        assert all(with_future[key] == without_future[key] for key in common_keys)

    def test_debts_and_labels_on_messy_data(self, spark, messy_source):
        allocations = run_sql_definition(
            "invoice_allocations", messy_source
        ).to_pylist()

        def compute_debt(sale: dict, days_later: int):
            as_of = sale["posting_date"] + timedelta(days_later)
            dated_allocations = [
                row
                for row in allocations
                if row["invoice"] == sale["invoice"] and row["entry_date"]
            ]
            received = sum(
                row["amount"] for row in dated_allocations if row["entry_date"] <= as_of
            )
            return sale["total"] - sale["paid"] + sale["change"] - received

        from_date = date(2026, 1, 31)
        to_date = date(2026, 6, 30)
        named_customer_sales = [
            sale
            for sale in load_sales(messy_source)
            if sale["is_named"] and sale["posting_date"]
        ]
        expected = [
            (sale["invoice"], compute_debt(sale, 0), compute_debt(sale, 30) > 0)
            for sale in named_customer_sales
            if from_date <= sale["posting_date"] <= to_date
            and compute_debt(sale, 0) > 0
        ]
        rows = collect_dicts(
            jobs.credit_repayment_model(
                spark, messy_source, "2026-01-01", from_date, to_date
            )
        )
        assert sorted(
            (row["invoice"], row["debt"], row["is_late"]) for row in rows
        ) == sorted(expected)
        assert all(0 < row["late_probability"] < 1 for row in rows)

    def test_probability_defaults_to_half_without_history(self, spark, tmp_path):
        source = (
            Shop()
            .invoice("I1", 10, customer="New", posting_date=date(2026, 5, 2))
            .write(tmp_path)
        )
        assert [
            row["late_probability"]
            for row in collect_dicts(jobs.credit_repayment_model(spark, source))
        ] == [0.5]

    def test_rejects_training_window_with_unobserved_labels(self, spark, sample):
        with pytest.raises(ValueError, match="at least 30 days"):
            jobs.credit_repayment_model(spark, sample, learn_through="2026-04-15")


class TestSegments:
    @pytest.fixture(scope="class")
    @staticmethod
    def segmented(spark, sample) -> list[dict]:
        return collect_dicts(jobs.customer_segments(spark, sample))

    def test_segments_are_compact_and_ordered_by_spend(self, segmented):
        rfm_features = (
            pd.DataFrame(segmented)
            .set_index("segment")[["recency_days", "n_invoices", "spend"]]
            .astype(float)
        )
        log_features = np.log1p(rfm_features)
        scaled_features = (log_features - log_features.mean()) / log_features.std(
            ddof=0
        )
        centroids = scaled_features.groupby("segment").mean()
        squared_distances = (
            (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        labels = scaled_features.index.to_numpy() - 1
        assert list(centroids.index) == [1, 2, 3, 4, 5]
        assert rfm_features.groupby("segment")["spend"].mean().is_monotonic_increasing
        assert (
            squared_distances[np.arange(len(labels)), labels].sum()
            <= 0.28 * (scaled_features.to_numpy() ** 2).sum()
        )
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97

    def test_segments_are_independent_of_input_partitioning(
        self, spark, sample, segmented
    ):
        books = Books(spark, Folder(sample))
        actual_df = jobs.customer_segments(
            spark, books.replacing(invoices=books.table("invoices").repartition(7))
        )
        assert index_by_key(
            collect_dicts(actual_df), "segment", "customer"
        ) == index_by_key(segmented, "segment", "customer")

    def test_rfm_features_on_messy_data(self, spark, messy_source):
        as_of = date(2026, 6, 30)
        sales_by_customer = defaultdict(list)
        for sale in load_sales(messy_source):
            if (
                sale["is_named"]
                and sale["total"] > 0
                and sale["posting_date"]
                and sale["posting_date"] <= as_of
            ):
                sales_by_customer[sale["customer"]].append(
                    ((as_of - sale["posting_date"]).days, sale["total"])
                )
        expected = {
            customer: (
                min(days for days, _ in sales),
                len(sales),
                sum(total for _, total in sales),
            )
            for customer, sales in sales_by_customer.items()
        }
        rows = collect_dicts(jobs.customer_segments(spark, messy_source))
        assert {
            row["customer"]: (row["recency_days"], row["n_invoices"], row["spend"])
            for row in rows
        } == expected

    @pytest.mark.parametrize(
        "spends",
        [
            [7],
            [7, 7, 7],
            [1, 1, 50, 900, 900],
            [10] * 40 + [10.01, 10.02, 10.03, 1_000_000],
        ],
        ids=len,
    )
    def test_up_to_five_distinct_customer_profiles_get_separate_segments(
        self, spark, tmp_path, spends
    ):
        shop = Shop()
        for i, spend in enumerate(spends):
            shop.invoice(f"I{i}", spend, customer=f"customer {i}")
        rows = collect_dicts(jobs.customer_segments(spark, shop.write(tmp_path)))
        assert {(row["segment"], float(row["spend"])) for row in rows} == set(
            enumerate(sorted(set(spends)), start=1)
        )
