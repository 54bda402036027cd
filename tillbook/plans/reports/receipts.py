"""Printable sales summaries: each branch's report formatted as numbered text lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import safe_folder_name
from tillbook.operators.frames import cast_to_schema
from tillbook.operators.ordered import with_row_numbers
from tillbook.operators.scope import EVERY_BRANCH, BranchSelection
from tillbook.operators.tree import TOTAL, TOTAL_CARD, TOTAL_CASH
from tillbook.periods import PERIOD_END, PERIOD_START, DateLike, Period
from tillbook.plans.reports.ledger import build_ledger_tree
from tillbook.plans.reports.precedence import build_precedence_tree
from tillbook.session import resolve_output_folder
from tillbook.sources.books import Source, open_books
from tillbook.sources.csv_folders import publish_csv

RECEIPT_SCHEMA = (
    "branch string, line_no bigint, section string, caption string, amount_text string"
)

# Summary rows repeated in the receipt header, mapped to their captions in display order.
HEADER_CAPTIONS = {
    TOTAL: "Total Sales (With VAT)",
    TOTAL_CASH: "Total Cash",
    TOTAL_CARD: "Total Card",
}


def ledger_receipts(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
    branch: BranchSelection = EVERY_BRANCH,
    output: str | None = None,
) -> DataFrame:
    """Return each branch's collection ledger as numbered receipt lines.

    The sorted lines are also written as CSV, partitioned by branch, with branch and period columns.
    """
    period = Period.of(from_date, to_date)
    tree = build_ledger_tree(open_books(spark, source), period, branch)
    return _publish_receipts(
        tree, period, resolve_output_folder(spark, output, "ledger_receipts")
    )


def precedence_receipts(
    spark: SparkSession,
    source: Source,
    from_date: DateLike = PERIOD_START,
    to_date: DateLike = PERIOD_END,
    branch: BranchSelection = EVERY_BRANCH,
    output: str | None = None,
) -> DataFrame:
    """Write and return each branch's precedence report in the same format as `ledger_receipts`."""
    period = Period.of(from_date, to_date)
    tree = build_precedence_tree(open_books(spark, source), period, branch)
    return _publish_receipts(
        tree, period, resolve_output_folder(spark, output, "precedence_receipts")
    )


def build_receipt_lines(tree: DataFrame) -> DataFrame:
    """Prepend three header totals to each branch's tree and number the lines from 1 within each branch."""
    # Header lines get negative group numbers so that they sort before the first group.
    header_cases = " ".join(
        f"WHEN '{name}' THEN struct({group_ord} AS group_ord, 'header' AS section, '{caption}' AS caption)"
        for group_ord, (name, caption) in enumerate(
            HEADER_CAPTIONS.items(), start=-len(HEADER_CAPTIONS)
        )
    )
    lines = tree.selectExpr(
        "branch",
        "indent",
        "coalesce(amount, 0) AS amount",
        f"""inline(array(
            struct(group_ord, row_kind AS section, name AS caption),
            CASE if(row_kind = 'summary', name, NULL) {header_cases} END))""",
    ).filter("section IS NOT NULL")
    numbered_lines = with_row_numbers(
        lines, ["branch"], ["group_ord", "indent", "caption", "amount"], "line_no"
    )
    return cast_to_schema(
        numbered_lines.selectExpr("*", "string(amount) AS amount_text"), RECEIPT_SCHEMA
    )


def _publish_receipts(tree: DataFrame, period: Period, path: str) -> DataFrame:
    lines = build_receipt_lines(tree)
    metadata_cols = {
        "from_date": F.lit(period.first),
        "to_date": F.lit(period.last),
        "branch_folder": safe_folder_name("branch"),
    }
    publish_csv(
        lines.withColumns(metadata_cols).sortWithinPartitions(
            "branch_folder", "line_no"
        ),
        path,
        ["branch_folder"],
    )
    return lines
