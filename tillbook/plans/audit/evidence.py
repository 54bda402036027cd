"""Evidence for external audits: invoice number gaps and invoice sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import invoice_number, invoice_series
from tillbook.operators.frames import cast_to_schema
from tillbook.operators.invoices import join_listed_branches, submitted_invoices
from tillbook.operators.materialize import broadcast_if_small, materialize
from tillbook.operators.ordered import with_range_slice, with_previous_non_null
from tillbook.sources.books import Source, open_books


def invoice_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find ranges of missing numbers in each till's series. Draft and cancelled invoice numbers count as used.

    Numbers are packed into 64-bit bitmaps before the shuffle. Only the boundaries of consecutive runs in each
    bitmap are then sorted, and a gap is the range between the end of one run and the start of the next.
    """
    invoices = open_books(spark, source).table("invoices")
    run_boundaries = (
        invoices.select(
            invoice_series("name").alias("series"),
            invoice_number("name").alias("number"),
        )
        .groupBy("series", F.expr("number div 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(number % 64))) AS present"))
        .selectExpr(
            "series",
            "word",
            "present & ~shiftleft(present, 1) AS starts",
            "present & ~shiftrightunsigned(present, 1) AS ends",
            "explode(sequence(0, 63)) AS bit",
        )
        .filter("getbit(starts | ends, bit) = 1")
        .selectExpr(
            "series",
            "word * 64 + bit AS number",
            "getbit(starts, bit) = 1 AS starts_run",
        )
    )
    return (
        with_previous_non_null(
            run_boundaries, ["series"], ["number"], previous="number"
        )
        .filter("starts_run AND number > previous + 1")
        .selectExpr(
            "series",
            "previous + 1 AS first_missing",
            "number - 1 AS last_missing",
            "number - previous - 1 AS n_missing",
        )
    )


def audit_sample(spark: SparkSession, source: Source, picks: int = 60) -> DataFrame:
    """Draw a monetary-unit sample of each branch's invoices, so larger amounts are more likely to be selected.

    The cumulative amount in cents, ordered by invoice name, is split into `picks` equal intervals, each sampled
    at its midpoint. `hits` counts the sample points within an invoice. Points are first assigned to range slices
    of invoices, so only slices that contain a point are sorted.
    """
    books = open_books(spark, source)
    invoices = materialize(
        join_listed_branches(submitted_invoices(books), books)
        .filter("grand_total != 0")
        .selectExpr(
            "branch",
            "invoice",
            "grand_total",
            "bigint(abs(grand_total) * 100) AS cents",
        )
        .transform(with_range_slice, ["branch", "invoice"])
    )
    sampled_slices = broadcast_if_small(
        invoices.groupBy("branch", "slice")
        .agg(F.expr("sum(cents) AS cents"))
        .selectExpr(
            "*",
            "sum(cents) OVER (PARTITION BY branch) AS all_cents",
            "sum(cents) OVER (PARTITION BY branch ORDER BY slice) - cents AS first_cent",
        )
        .transform(_filter_sampled_ranges, picks)
        .selectExpr("branch", "slice", "all_cents", "first_cent AS slice_start")
    )
    slice_window = "OVER (PARTITION BY branch, slice ORDER BY invoice)"
    sample = (
        invoices.join(sampled_slices, ["branch", "slice"])
        .selectExpr(
            "*", f"slice_start + sum(cents) {slice_window} - cents AS first_cent"
        )
        .transform(_filter_sampled_ranges, picks)
    )
    return cast_to_schema(
        sample,
        "branch string, invoice string, grand_total decimal(18,2), first_cent bigint, hits int",
    )


def _filter_sampled_ranges(runs: DataFrame, picks: int) -> DataFrame:
    """Keep ranges (start `first_cent`, length `cents`) of `all_cents` that contain sample points, counted in `hits`."""

    def count_points_below(offset: str) -> str:
        return f"(CAST({offset} AS decimal(20,0)) * {2 * picks:d} + all_cents - 1) div (all_cents * 2BD)"

    hits_expr = f"{count_points_below('first_cent + cents')} - {count_points_below('first_cent')} AS hits"
    return runs.selectExpr("*", hits_expr).filter("hits > 0")
