"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import datetime, time
from itertools import pairwise
from types import SimpleNamespace

import pytest

from tests.shop import DAY, Shop
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    track_task_metrics,
    collect_tuples,
)
from tillbook import Books, Folder, jobs
from tillbook.operators import materialize
from tillbook.operators.frames import repeat_rows, sort_skew_safe
from tillbook.operators.payments import invoice_allocations
from tillbook.session import override_settings, get_shared_folder
from tillbook.sources import books as books_module


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df) -> str:
        with override_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def all_plans_of(spark, plan_of, monkeypatch):
    """Return a function that captures the executed plans of a job's checkpoints and the plan of its result."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_explain(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(plan_of(df).partition("== Initial Plan ==")[0])
        return checkpointed_df

    def capture_all_plans(job) -> str:
        monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_explain)
        result_plan = plan_of(job())
        return "".join([*plans, result_plan])

    return capture_all_plans


def find_shuffled_tables(plan: str) -> list[tuple[str, str]]:
    """Return (first partition key, table) for each shuffle that reads directly from a table scan."""
    nodes = re.findall(
        r"Exchange hashpartitioning\((\w+)|FileScan.*/(\w+)\.parquet|Exchange|Scan",
        plan,
    )
    return [(key, table) for (key, _), (_, table) in pairwise(nodes) if key and table]


def find_table_scan(plan: str, table: str) -> str:
    return next(
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    )


def test_business_window_and_branch_filters_are_pushed_down(
    spark, messy_source, plan_of
):
    scan = find_table_scan(
        plan_of(jobs.precedence_groups(spark, messy_source, branch="Doha")), "invoices"
    )
    pushed_filters = scan[scan.index("PushedFilters") :]
    assert "GreaterThanOrEqual(posting_date,2026-01-01)" in pushed_filters
    assert "LessThanOrEqual(posting_date,2026-07-01)" in pushed_filters
    assert "EqualTo(pos_profile,Doha)" in pushed_filters
    assert "EqualTo(docstatus,1)" in pushed_filters
    assert not re.search("modified|paid_amount|is_pos", scan)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        *(
            "collection_ledger",
            "collection_by_precedence",
            "collection_all_branches",
            "pos_tender_tree",
        ),
        *(
            "branch_invoice_register",
            "report_request_totals",
            "duplicate_payment_suspects",
            "return_sale_matching",
        ),
    ],
)
def test_plans_use_only_equi_joins_and_no_python_udfs(
    spark, messy_source, all_plans_of, name
):
    plans = all_plans_of(lambda: getattr(jobs, name)(spark, messy_source))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plans)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("job", [jobs.collection_ledger, jobs.daily_close])
def test_ledger_shuffles_invoices_and_payment_entries_once_each(
    spark, messy_source, all_plans_of, job
):
    shuffled_tables = find_shuffled_tables(
        all_plans_of(lambda: job(spark, messy_source))
    )
    assert shuffled_tables.count(("invoice", "invoices")) == 1
    assert shuffled_tables.count(("entry", "payment_entries")) == 1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_ledger_scans_invoices_once_for_prefilter_and_once_for_lines(
    spark, messy_source, all_plans_of
):
    plans = all_plans_of(lambda: jobs.collection_ledger(spark, messy_source))
    assert len(re.findall(r"FileScan.*/invoices\.parquet", plans)) == 2


@pytest.mark.usefixtures("as_on_a_cluster")
def test_single_day_ledger_shuffles_few_payments_above_broadcast_limit(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(materialize, "MAX_BROADCAST_BYTES", 0)
    books = Books(spark, Folder(str(data_dir / "sf0.01")))
    with track_task_metrics(spark) as metrics:
        jobs.collection_ledger(
            spark, books, "2026-03-01", "2026-03-01", "Saihat"
        ).toArrow()
    n_payments = sum(
        books.table(name).count()
        for name in ("till_payments", "allocations", "payment_entries")
    )
    assert 0 < metrics["shuffled"] < n_payments / 10


def test_skewed_invoice_and_order_joins_are_split_in_default_session(
    spark, tmp_path, all_plans_of
):
    ids_df = spark.range(30_000, numPartitions=6)
    allocations_df = ids_df.selectExpr(
        "md5(string(id)) AS parent",
        "'Sales Invoice' AS reference_doctype",
        "concat('I', if(id % 3 = 0, 0, id % 401)) AS reference_name",
        "CAST(abs(xxhash64(id)) / 1e4 AS decimal(18,2)) AS allocated_amount",
        "'Sales Order' AS advance_voucher_type",
        "concat('SO', if(id % 3 = 1, 0, id % 401)) AS advance_voucher_no",
    )
    entries_df = ids_df.selectExpr(
        "md5(string(id)) AS name",
        "1 AS docstatus",
        "'Receive' AS payment_type",
        "date(NULL) AS posting_date",
        "'Cash' AS mode_of_payment",
    )
    shop = Shop()
    for i in range(401):
        shop.invoice(f"I{i}", 0).order(f"SO{i}")
    books = Books(spark, Folder(shop.write(tmp_path))).replacing(
        allocations=allocations_df, payment_entries=entries_df
    )
    unforced_skew_join_conf = CLUSTER_LIKE_CONF | {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.shuffle.partitions": "20",
    }
    with override_settings(spark, unforced_skew_join_conf):
        plans = all_plans_of(lambda: jobs.collection_ledger(spark, books))
    joins = re.findall(
        r"Join(\(skew=true\))? \[(coalesce\(sales_order|invoice#\d+, warehouse)", plans
    )
    assert len(joins) == 2 and all(is_split for is_split, _ in joins)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_payout_with_a_third_of_allocations_triggers_skew_join(
    spark, messy_source, plan_of
):
    books = Books(spark, Folder(messy_source))
    allocations_df = spark.range(60_000, numPartitions=8).selectExpr(
        "concat('PAY-', if(id % 3 = 0, 1, id % 401)) AS parent",
        "'Sales Invoice' AS reference_doctype",
        "md5(string(id)) AS reference_name",
        "1.00 AS allocated_amount",
        "string(NULL) AS advance_voucher_type",
        "string(NULL) AS advance_voucher_no",
    )
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
    }
    with override_settings(spark, small_partition_conf):
        joined_df = invoice_allocations(books.replacing(allocations=allocations_df))
        joined_df.toArrow()
        assert "skew=true" in plan_of(joined_df)


def test_top_customers_applies_window_group_limit_before_shuffle(
    spark, messy_source, plan_of
):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan_of(jobs.top_home_customers(spark, messy_source)),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_lines_are_generated_and_sorted_across_partitions(spark):
    lines_df = repeat_rows(
        spark.range(1).selectExpr("string(id) AS name", "400000 AS copies"), "copies"
    )
    partition_sizes_df = (
        sort_skew_safe(lines_df, ["name"])
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 300_000


@pytest.mark.usefixtures("as_on_a_cluster")
def test_only_fixed_size_bitmaps_are_broadcast_above_size_limits(
    spark, messy_source, plan_of, monkeypatch
):
    def find_non_bitmap_broadcasts() -> list[str]:
        plan = plan_of(jobs.ledger_tender_lines(spark, messy_source, branch="Doha"))
        return [
            line
            for line in plan.splitlines()
            if "BroadcastHashJoin" in line and "[_word#" not in line
        ]

    assert find_non_bitmap_broadcasts()
    monkeypatch.setattr(materialize, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(books_module, "MAX_LOOKUP_BYTES", 0)
    assert not find_non_bitmap_broadcasts()


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "collection_ledger",
        "ledger_omitted_returns",
        "register_refresh",
        "stream_cancellation_alerts",
    ],
)
def test_results_are_unchanged_above_size_limits(
    spark, messy_source, monkeypatch, name
):
    monkeypatch.setattr(materialize, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(books_module, "MAX_LOOKUP_BYTES", 0)
    assert_matches_sql(getattr(jobs, name)(spark, messy_source), name, messy_source)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def make_cash_sales_books(
    spark, folder, n_invoices: int, shop: Shop | None = None
) -> Books:
    shop = shop or Shop()
    for i in range(n_invoices):
        shop.invoice(f"I{i}", 10, [("Cash", 10)])
    return Books(spark, Folder(shop.write(folder)))


@pytest.mark.parametrize(
    "name",
    [
        "collection_by_precedence",
        "daily_close_reconciliation",
        "precedence_drilldown",
        "precedence_receipts",
        "invoice_settlement",
        "ledger_tender_lines",
        "daily_close",
        "daily_close_restatement",
        "stream_daily_close",
        "precedence_groups",
    ],
)
def test_task_count_scales_with_invoice_count(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(books_module, "INVOICES_PER_TASK", 10)
    books = make_cash_sales_books(spark, tmp_path, 480)
    with track_task_metrics(spark) as metrics:
        getattr(jobs, name)(spark, books).toArrow()
    assert metrics["most_tasks"] >= 48


@pytest.mark.parametrize(
    "job",
    [
        jobs.precedence_drilldown,
        jobs.precedence_receipts,
        jobs.invoice_settlement,
        jobs.ledger_tender_lines,
        jobs.daily_close,
        jobs.daily_close_restatement,
        jobs.stream_daily_close,
        jobs.precedence_groups,
    ],
)
def test_payment_entries_and_orders_are_not_broadcast_even_when_small(
    spark, tmp_path, all_plans_of, job
):
    shop = (
        Shop()
        .invoice("I1", 100, [("Cash", 40)])
        .order("SO1")
        .entry("P1", "Mada")
        .pays("I1", 60, citing="SO1")
    )
    plans = all_plans_of(lambda: job(spark, shop.write(tmp_path)))
    assert set(re.findall(r"(\w+Join) \[(?:entry|coalesce\(sales_order)#", plans)) == {
        "SortMergeJoin"
    }


@pytest.mark.parametrize(
    ("job", "n_held"),
    [
        (jobs.ledger_tender_lines, 4),
        (jobs.daily_close, 5),
        (jobs.daily_close_restatement, 5),
        (jobs.stream_daily_close, 5),
        (jobs.precedence_groups, 5),
    ],
)
def test_sort_buffers_and_hash_tables_per_task_are_bounded(
    spark, tmp_path, job, n_held
):
    """With an input this small, each sort buffer or hash table uses one memory page."""
    books = make_cash_sales_books(spark, tmp_path, 2000)
    with track_task_metrics(spark) as metrics:
        job(spark, books).toArrow()
    assert 1 < metrics["task_pages"] < n_held + 1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_restatement_shuffles_few_unchanged_invoices_above_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    shop, output = Shop(), str(tmp_path / "output")
    shop.tables["invoice_changes"] = [{"change_id": 1, "op": "delete", "name": "I7"}]
    books = make_cash_sales_books(spark, tmp_path, 3000, shop)
    jobs.daily_close(spark, books, output=output)
    monkeypatch.setattr(materialize, "MAX_BROADCAST_BYTES", 0)
    with track_task_metrics(spark) as metrics:
        restated_rows = collect_tuples(
            jobs.daily_close_restatement(spark, books, output).select(
                "action", "old_total", "new_total"
            )
        )
    assert restated_rows == [("restated", 30_000, 29_990)]
    assert metrics["shuffled"] < 300


@pytest.mark.usefixtures("as_on_a_cluster")
def test_report_pack_shuffles_source_tables_once_and_lines_only_for_counts(
    spark, tmp_path
):
    books = make_cash_sales_books(spark, tmp_path, 3000)
    with track_task_metrics(spark) as metrics:
        totals = collect_tuples(
            jobs.month_end_report_pack(spark, books)
            .filter("n_invoices > 0")
            .select("n_invoices", "total")
        )
    assert totals == [(3000, 30_000)] * 6
    # Shuffled per invoice: its row, its till payment, its key for the prefilter, and its key in each of the six reports.
    assert metrics["shuffled"] < 10 * 3000
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("buckets_")
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_report_requests_share_one_shuffle_of_source_tables(spark, tmp_path):
    shop = Shop()
    request_fields = {
        "requested_at": datetime.combine(DAY, time(12)),
        "pos_profile": "Saihat",
    }
    shop.tables["report_requests"] = [
        {"request_id": request_id, "report": report, **request_fields}
        for request_id, report in enumerate(["collection_ledger", "invoice_register"])
    ]
    books = make_cash_sales_books(spark, tmp_path, 3000, shop)
    with track_task_metrics(spark) as metrics:
        answers_df = jobs.report_request_answers(spark, books)
        totals = collect_tuples(
            answers_df.filter("name IN ('TOTAL', 'grand_total')").select(
                "request_id", "amount"
            )
        )
    assert sorted(totals) == [(0, 30_000), (1, 30_000)]
    assert metrics["shuffled"] < 3 * 3000
