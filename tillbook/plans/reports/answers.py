"""Batch evaluation of all report requests, each using the rules of its own report.

Requests are never joined to invoices. Each report evaluates every invoice once, and its measures are aggregated by
branch, label and calendar tick. A request's result is then the difference between two running totals (prefix sums).

Open advances are not additive across days, because a request excludes those applied to its own invoices. They get
separate running totals for each requested start day, identified by `since`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.business_time import has_valid_timestamp
from tillbook.functions.labels import ledger_bucket, short_mode
from tillbook.functions.money import sums_or_zero
from tillbook.operators.buckets import bucket_books
from tillbook.operators.frames import exprs, join_null_safe, cast_to_schema, union_all
from tillbook.operators.invoices import (
    get_branch_warehouses,
    get_listed_branches,
    submitted_invoices,
    with_channel,
)
from tillbook.operators.ledger import aggregate_ledger
from tillbook.operators.materialize import Sized, broadcast_if_small, materialize
from tillbook.operators.registers import (
    RegisterLayout,
    build_branch_register_rows,
    build_register_rows,
)
from tillbook.operators.scope import BranchScope
from tillbook.operators.tree import (
    aggregate_mode_groups,
    number_groups,
    build_summary_rows,
)
from tillbook.plans.reports.pooled import (
    pooled_bucket,
    build_pooled_items,
    aggregate_pooled_groups,
)
from tillbook.plans.reports.precedence import (
    aggregate_precedence_groups,
    precedence_bucket,
    build_precedence_items,
)
from tillbook.plans.reports.requests import (
    get_known_requests,
    get_report_kinds,
    invoice_tick,
)
from tillbook.plans.reports.till_tree import build_till_items
from tillbook.rules import Rules
from tillbook.session import compute_num_partitions
from tillbook.sources.books import Books, Source, open_books

ANSWER_SCHEMA = "request_id bigint, position int, report string, row_kind string, name string, amount decimal(28,2)"

# Running totals are partitioned by the run keys and group keys. `goes_last` flags the till report's return groups.
_RUN_KEYS = ["report", "branch", "since"]
_GROUP_KEYS = ["goes_last", "label"]
# A group is included if it has any rows. Its amount is null unless at least one row has a non-null amount.
_MEASURES = ("n_rows", "n_amounts", "amount")
# A request has one span (tick range) per branch, and each span looks up a few hundred running totals.
SPANS_PER_TASK = 8_000


def report_request_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the initial view of each requested report: a tree's group and summary rows, or a register's footer.

    A request is one run of its report over the branches and dates in `report_request_scopes`, including unlisted
    branches. The cost per request is independent of the length of its period.
    """
    books = open_books(spark, source)
    requests = get_known_requests(books).filter("size(branches) > 0")
    spans = requests.filter("first_tick <= last_tick").withColumn(
        "branch", F.explode("branches")
    )
    request_totals = _sum_by_request(
        spans, materialize(_aggregate_measures_by_tick(bucket_books(books), spans))
    )
    # Use the request ID as the branch key so that each request gets its own tree.
    tree_groups = request_totals.withColumnRenamed("request_id", "branch").withColumn(
        "short_mode", short_mode("label")
    )
    groups = number_groups(tree_groups, _GROUP_KEYS)
    groups = groups._replace(rows=groups.rows.withColumn("request_id", F.col("branch")))
    answers = union_all(
        _build_trees(requests, groups, books.rules),
        _build_footers(requests, groups.rows, books.rules),
    )
    return cast_to_schema(answers, ANSWER_SCHEMA)


def _get_register_layouts(rules: Rules) -> dict[str, RegisterLayout]:
    return {
        "invoice_register": RegisterLayout(rules),
        "branch_invoice_register": RegisterLayout(rules, True),
    }


def _aggregate_measures_by_tick(books: Books, spans: DataFrame) -> DataFrame:
    """Compute per-tick deltas for each series. Multi-branch reports also get all-branch series with a null branch."""
    report_kinds = get_report_kinds(books.rules)
    warehouses = get_branch_warehouses(books)
    invoices = (
        with_channel(submitted_invoices(books), books.rules)
        .withColumns(
            {"branch": F.col("pos_profile"), "is_timed": has_valid_timestamp()}
        )
        .join(warehouses, "branch", "left")
    )
    full_scope = BranchScope(books, invoices, get_listed_branches(books), warehouses)

    def build_scope(report: str) -> BranchScope:
        return replace(
            full_scope,
            invoices=invoices.withColumn(
                "tick", invoice_tick(report_kinds[report])
            ).dropna(subset="tick"),
        )

    def sum_and_unpivot(register: DataFrame, report: str) -> DataFrame:
        money_columns = _get_register_layouts(books.rules)[report].money_columns
        sums = register.groupBy("branch", "tick").agg(*sums_or_zero(*money_columns))
        return sums.unpivot(["branch", "tick"], money_columns, "label", "amount")

    tenders, applied, received = aggregate_ledger(
        books, build_scope("collection_ledger"), None, "tick"
    )
    pooled_items = build_pooled_items(
        build_scope("collection_all_branches"), "pos_profile", "tick"
    )
    till_items = build_till_items(build_scope("pos_tender_tree"), "tick").withColumn(
        "goes_last", F.col("is_return")
    )
    groups = {
        "collection_ledger": union_all(tenders, applied),
        "collection_by_precedence": aggregate_precedence_groups(
            build_precedence_items(build_scope("collection_by_precedence"), "tick"),
            "tick",
        ),
        "pos_tender_tree": aggregate_mode_groups(till_items, "goes_last", "tick"),
        "collection_all_branches": aggregate_pooled_groups(
            pooled_items.withColumn("branch", F.col("pos_profile")), "tick"
        ),
    }
    for report, build_rows in (
        ("invoice_register", build_register_rows),
        ("branch_invoice_register", build_branch_register_rows),
    ):
        groups[report] = sum_and_unpivot(build_rows(build_scope(report)), report)
    is_single_branch = F.col("report").isin(
        [report for report, kind in report_kinds.items() if kind.single_branch]
    )
    branches = F.when(is_single_branch, F.array("branch")).otherwise(
        F.expr("array_distinct(array(branch, NULL))")
    )
    additive_measures = (
        union_all(
            *[
                rows.withColumn("report", F.lit(report))
                for report, rows in groups.items()
            ]
        )
        .withColumn("branch", F.explode(branches))
        .groupBy("report", "branch", *_GROUP_KEYS, "tick")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "count(amount) AS n_amounts",
                "sum(amount) AS amount",
            )
        )
    )
    return union_all(
        additive_measures, _compute_open_advance_deltas(received, applied, spans)
    )


def _compute_open_advance_deltas(
    received: DataFrame, applied: DataFrame, spans: DataFrame
) -> DataFrame:
    """Compute per-tick changes in open advances for each requested start tick.

    An advance is added on its receipt date and subtracted when it is next applied. It is excluded if it was
    already applied between the start tick and its receipt.
    """
    advances = (
        received.selectExpr(
            "branch",
            "entry",
            "label",
            "amount",
            "2 * unix_date(entry_date) + 1 AS opens",
        )
        .join(
            applied.select("branch", "entry", "tick").distinct(),
            ["branch", "entry"],
            "left",
        )
        .groupBy("branch", "entry", "label", "amount", "opens")
        .agg(
            *exprs(
                "max(if(tick < opens, tick, NULL)) AS used",
                "min(if(tick >= opens, tick, NULL)) AS shuts",
            )
        )
        .groupBy("branch", "label", "used", "opens", "shuts")
        .agg(*exprs("count(*) AS n_advances", "sum(amount) AS advanced"))
    )
    tick_ranges = (
        spans.filter("report = 'collection_ledger'")
        .groupBy("report", "branch", F.expr("first_tick AS since"))
        .agg(F.expr("max(last_tick) AS until"))
    )
    return (
        advances.join(broadcast_if_small(tick_ranges), "branch")
        .filter("opens BETWEEN since AND until AND (used IS NULL OR used < since)")
        .selectExpr("*", "stack(2, opens, 1, shuts, -1) AS (tick, sign)")
        .filter("tick <= until")
        .groupBy(*_RUN_KEYS, "label", "tick")
        .agg(
            *exprs("sum(sign * n_advances) AS n_rows", "sum(sign * advanced) AS amount")
        )
        .withColumn("n_amounts", F.col("n_rows"))
    )


def _sum_by_request(spans: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the total `amount` for each group in each request's report."""
    lookups = spans.selectExpr(
        "request_id",
        "report",
        "branch",
        "stack(3, first_tick, last_tick, 1, NULL, last_tick, 1, NULL, first_tick - 1, -1) AS (since, tick, sign)",
    )
    series_keys = [*_RUN_KEYS, *_GROUP_KEYS]
    lookup_points = join_null_safe(
        lookups.select(*_RUN_KEYS, "tick").distinct(),
        deltas.select(series_keys).distinct(),
        _RUN_KEYS,
    )
    window_clause = f"OVER (PARTITION BY {', '.join(series_keys)} ORDER BY tick)"
    running_totals = (
        union_all(deltas, lookup_points.withColumn("is_read", F.lit(True)))
        .selectExpr(
            *series_keys,
            "tick",
            "is_read",
            *[f"sum({name}) {window_clause} AS {name}" for name in _MEASURES],
        )
        .filter("is_read AND n_rows > 0")
    )
    # Pack each lookup's per-label totals into one row, and explode them only after the shuffle by request.
    join_key = f"struct({', '.join(_RUN_KEYS)}, tick) AS point"
    n_partitions = compute_num_partitions(
        spans.sparkSession, spans.count(), SPANS_PER_TASK
    )
    packed_totals = (
        running_totals.selectExpr(join_key, *_GROUP_KEYS, *_MEASURES)
        .repartition(n_partitions, "point")
        .groupBy("point")
        .agg(F.collect_list(F.struct(*_GROUP_KEYS, *_MEASURES)).alias("totals"))
    )
    return (
        lookups.selectExpr("request_id", "sign", join_key)
        .repartition(n_partitions, "point")
        .join(packed_totals.hint("merge"), "point")
        .select("request_id", "point.report", "sign", "totals")
        .repartition(n_partitions, "request_id")
        .selectExpr("request_id", "report", "sign", "inline(totals)")
        .groupBy("request_id", "report", *_GROUP_KEYS)
        .agg(*exprs(*[f"sum(sign * {name}) AS {name}" for name in _MEASURES]))
        .filter("n_rows > 0")
        .selectExpr(
            "request_id",
            "report",
            *_GROUP_KEYS,
            "CAST(if(n_amounts > 0, amount, NULL) AS decimal(28,2)) AS amount",
        )
    )


def _build_trees(
    requests: DataFrame, numbered_groups: Sized, rules: Rules
) -> DataFrame:
    """Build the group and summary rows for tree report requests."""
    report = F.col("report")
    buckets = {
        "collection_ledger": ledger_bucket("label"),
        "collection_by_precedence": precedence_bucket(),
        "collection_all_branches": pooled_bucket(),
    }
    bucket = F.coalesce(
        *[
            F.when(report == name, report_bucket)
            for name, report_bucket in buckets.items()
        ]
    )
    groups = numbered_groups._replace(
        rows=numbered_groups.rows.filter(~report.isin(*_get_register_layouts(rules)))
    )
    summary_requests = requests.filter(report.isin(*buckets)).selectExpr(
        "request_id", "report", "request_id AS branch"
    )
    summaries = build_summary_rows(groups, summary_requests, bucket, rules).join(
        summary_requests, "branch"
    )
    return union_all(
        groups.rows.selectExpr("*", "'group' AS row_kind", "label AS name"),
        summaries.selectExpr("*", "'summary' AS row_kind"),
    ).withColumnRenamed("group_ord", "position")


def _build_footers(
    requests: DataFrame, request_totals: DataFrame, rules: Rules
) -> DataFrame:
    layouts = _get_register_layouts(rules)
    label_arrays = [
        F.when(F.col("report") == report, F.lit(layout.money_columns))
        for report, layout in layouts.items()
    ]
    return (
        requests.select(
            "request_id",
            "report",
            F.posexplode(F.coalesce(*label_arrays)).alias("place", "label"),
        )
        .join(
            request_totals.filter(F.col("report").isin(*layouts)),
            ["request_id", "report", "label"],
            "left",
        )
        .selectExpr(
            "*", "place + 1 AS position", "'footer' AS row_kind", "label AS name"
        )
        .fillna(0, "amount")
    )
