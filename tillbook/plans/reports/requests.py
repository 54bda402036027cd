"""Report requests: resolve the raw filters submitted by staff and process them in a single batch."""

from dataclasses import dataclass
from datetime import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.business_time import (
    business_date,
    is_on_cutoff,
    has_valid_timestamp,
)
from tillbook.functions.money import sums_or_zero
from tillbook.functions.text import split_names
from tillbook.operators.frames import exprs, join_null_safe, cast_to_schema, union_all
from tillbook.operators.invoices import submitted_invoices
from tillbook.operators.materialize import broadcast_if_small, materialize
from tillbook.operators.users import get_default_branches
from tillbook.rules import Rules
from tillbook.session import resolve_output_folder
from tillbook.sources.books import Books, Source, open_books
from tillbook.sources.store import StoredTable

REJECTED_SCHEMA = "request_id bigint, report string, requested_by string, reason string"

_MEASURES = ("n_invoices", "n_returns", "grand_total")


@dataclass(frozen=True)
class ReportKind:
    """Invoice selection settings for a report. If `cutoff` is None, the period applies to the posting date only."""

    single_branch: bool
    cutoff: time | None
    till_only: bool = False


def get_report_kinds(rules: Rules) -> dict[str, ReportKind]:
    """Return the settings of each supported report, keyed by report name."""
    return {
        "collection_ledger": ReportKind(single_branch=True, cutoff=rules.branch_cutoff),
        "collection_by_precedence": ReportKind(
            single_branch=True, cutoff=rules.branch_cutoff
        ),
        "pos_tender_tree": ReportKind(single_branch=True, cutoff=None, till_only=True),
        "collection_all_branches": ReportKind(
            single_branch=False, cutoff=rules.chain_cutoff
        ),
        "invoice_register": ReportKind(single_branch=False, cutoff=None),
        "branch_invoice_register": ReportKind(
            single_branch=False, cutoff=rules.chain_cutoff
        ),
    }


def user_default_branch(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's default branch: the first listed branch they can access, ordered by name."""
    default_branches = get_default_branches(open_books(spark, source))
    return cast_to_schema(
        default_branches,
        "login string, branch string, warehouse string, n_branches bigint",
    )


def report_request_scopes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the time window and branches to read for each request. A null branch means all branches.

    Invalid requests are written to the `rejected` table under `output`, with the rejection reason.
    """
    books = open_books(spark, source)
    folder = resolve_output_folder(spark, output, "report_request_scopes")
    StoredTable(spark, f"{folder}/rejected", REJECTED_SCHEMA).replace(
        rejected_report_requests(spark, books)
    )
    kinds = get_report_kinds(books.rules)
    start_offsets = {
        name: f"0 {kind.cutoff or time.min}" for name, kind in kinds.items()
    }
    end_offsets = {
        name: f"1 {kind.cutoff}" if kind.cutoff else f"0 {time.max}"
        for name, kind in kinds.items()
    }
    scopes = _resolve_requests(books).selectExpr(
        "request_id",
        "explode(branches) AS branch",
        "report",
        f"CAST(first_day AS timestamp_ntz) + {_interval_by_report(start_offsets)} AS window_start",
        f"CAST(last_day AS timestamp_ntz) + {_interval_by_report(end_offsets)} AS window_end",
    )
    return cast_to_schema(
        scopes,
        "request_id bigint, branch string, report string, window_start timestamp_ntz, window_end timestamp_ntz",
    )


def rejected_report_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return invalid requests with their rejection reason: 'unknown_report' or 'no_branch'."""
    rejected = (
        _resolve_requests(open_books(spark, source))
        .filter("branches IS NULL OR size(branches) = 0")
        .selectExpr(
            "*", "if(branches IS NULL, 'unknown_report', 'no_branch') AS reason"
        )
    )
    return cast_to_schema(rejected, REJECTED_SCHEMA)


def report_request_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and total value of the invoices matching each request, scanning the invoices once.

    Prefix sums avoid joining requests to invoices. Running totals are computed per report and branch, and each
    request's result is the difference between the totals at its two boundaries, regardless of period length.
    """
    books = open_books(spark, source)
    requests = get_known_requests(books)
    boundaries = (
        requests.filter("first_tick <= last_tick")
        .selectExpr("*", "explode(branches) AS branch")
        .selectExpr(
            "request_id",
            "report",
            "branch",
            "stack(2, first_tick - 1, -1, last_tick, 1) AS (tick, sign)",
        )
    )
    key_cols = ["report", "branch", "tick"]
    cumulative_window = "OVER (PARTITION BY report, branch ORDER BY tick)"
    running_totals = (
        union_all(
            _aggregate_invoices_by_tick(books),
            boundaries.selectExpr(*key_cols, "true AS is_read"),
        )
        .groupBy(*key_cols)
        .agg(F.expr("bool_or(is_read) AS is_read"), *sums_or_zero(*_MEASURES))
        .selectExpr(
            *key_cols,
            "is_read",
            *[f"sum({name}) {cumulative_window} AS {name}" for name in _MEASURES],
        )
        .filter("is_read")
    )
    signed_totals = join_null_safe(
        boundaries, broadcast_if_small(running_totals), key_cols
    ).selectExpr(
        "request_id", "report", *[f"sign * {name} AS {name}" for name in _MEASURES]
    )
    totals = (
        union_all(signed_totals, requests.select("request_id", "report"))
        .groupBy("request_id", "report")
        .agg(*sums_or_zero(*_MEASURES))
    )
    return cast_to_schema(
        totals,
        "request_id bigint, report string, n_invoices bigint, n_returns bigint, grand_total decimal(28,2)",
    )


def get_known_requests(books: Books) -> DataFrame:
    """Materialize the requests for supported reports, with their `branches`, `first_tick` and `last_tick`."""
    return materialize(
        _resolve_requests(books)
        .filter("branches IS NOT NULL")
        .drop("requested_by")
        .withColumns(_tick_range())
    )


def _resolve_requests(books: Books) -> DataFrame:
    """Resolve each request's filters into `first_day`, `last_day` and a `branches` array.

    The array is null for an unknown report, empty if no branch was resolved, and `[null]` for all branches.
    """
    kinds = get_report_kinds(books.rules)
    single_branch_reports = [name for name, kind in kinds.items() if kind.single_branch]
    default_branches = get_default_branches(books).selectExpr(
        "login AS requested_by", "branch AS home_branch"
    )
    report = F.col("report")
    branch_names = split_names("pos_profile")
    branches = (
        F.when(
            report.isin(single_branch_reports),
            F.expr(
                "array_compact(array(coalesce(nullif(pos_profile, ''), home_branch)))"
            ),
        )
        .when(report.isin(*kinds) & (F.size(branch_names) > 0), branch_names)
        .when(report.isin(*kinds), F.expr("array(string(NULL))"))
    )
    return (
        books.table("report_requests")
        .join(broadcast_if_small(default_branches), "requested_by", "left")
        .withColumn("branches", branches)
        .selectExpr(
            "request_id",
            "report",
            "requested_by",
            "branches",
            "coalesce(from_date, date(requested_at)) AS first_day",
            "coalesce(to_date, date(requested_at)) AS last_day",
        )
    )


def _interval_by_report(intervals: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN INTERVAL '{interval}' DAY TO SECOND"
        for name, interval in intervals.items()
    )
    return f"CASE report {cases} END"


def invoice_tick(kind: ReportKind) -> Column:
    """Return an invoice's tick (integer time index) for a report, or null if the report always excludes it.

    Day d has two ticks: 2d is the cutoff instant, shared with the previous day, and 2d + 1 is the rest of the day.
    """
    if kind.cutoff is None:
        tick = F.expr("2 * unix_date(posting_date) + 1")
        return F.when(F.col("is_pos"), tick) if kind.till_only else tick
    past_cutoff = (~is_on_cutoff(kind.cutoff)).cast("int")
    return F.when(
        F.col("is_timed"), 2 * F.unix_date(business_date(kind.cutoff)) + past_cutoff
    )


def _tick_range() -> dict[str, Column]:
    """Return a request's inclusive tick bounds, from its first day's cutoff to the cutoff after its last day."""
    return {
        "first_tick": F.expr("2 * unix_date(first_day)"),
        "last_tick": F.expr("2 * unix_date(last_day) + 2"),
    }


def _aggregate_invoices_by_tick(books: Books) -> DataFrame:
    """Aggregate invoice measures by report, tick and branch. A null branch represents all branches."""
    kinds = get_report_kinds(books.rules)
    stack_args = ", ".join(f"'{name}', {name}" for name in kinds)
    return (
        submitted_invoices(books)
        .withColumn("is_timed", has_valid_timestamp())
        .groupBy(
            "pos_profile",
            *[invoice_tick(kind).alias(name) for name, kind in kinds.items()],
        )
        .agg(
            *exprs(
                "count(*) AS n_invoices",
                "count_if(is_return) AS n_returns",
                "sum(total) AS grand_total",
            )
        )
        .selectExpr(
            "pos_profile",
            *_MEASURES,
            f"stack({len(kinds)}, {stack_args}) AS (report, tick)",
        )
        .filter("tick IS NOT NULL")
        .selectExpr(
            "* EXCEPT (pos_profile)",
            "explode(array_distinct(array(pos_profile, NULL))) AS branch",
        )
    )
