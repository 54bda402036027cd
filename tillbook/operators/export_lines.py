"""Parse and validate the raw invoice lines exported by offline tills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.json_fields import (
    as_date,
    as_int,
    as_list,
    as_money,
    as_object,
    as_text,
    field_path,
    parse_json_strict,
    validated_object,
)
from tillbook.operators.materialize import materialize
from tillbook.sources.schemas import (
    DATE,
    FLAG,
    INVOICE_COLUMNS,
    MONEY,
    SALES_INVOICE,
    TEXT,
    to_ddl,
)

EXPORTED_COLUMNS = {
    name: dtype for name, dtype in INVOICE_COLUMNS.items() if name != "modified"
}

LOADED_SCHEMA = f"{to_ddl(EXPORTED_COLUMNS)}, line_id bigint, source_file string"
QUARANTINE_SCHEMA = "line_id bigint, source_file string, body string, reason string"
TILL_ROW_SCHEMA = (
    "parent string, position int, parenttype string, parentfield string, mode_of_payment string, "
    "amount decimal(18,2)"
)

_FIELD_PARSERS = {TEXT: as_text, DATE: as_date, FLAG: as_int, MONEY: as_money}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON line into invoice columns and `payments`, and materialize the result.

    Rejected lines get a `reason` and retain their raw `body`. Fields that cannot be parsed as their type become
    null; only an invalid name, posting date or grand total causes the line to be rejected.
    """
    return materialize(
        lines.withColumn(
            "parsed", parse_json_strict("body", [*EXPORTED_COLUMNS, "payments"])
        )
        .withColumn("sent", validated_object("parsed"))
        .withColumns(
            {
                name: _FIELD_PARSERS[dtype](field_path("sent", name))
                for name, dtype in EXPORTED_COLUMNS.items()
            }
        )
        .selectExpr(
            "line_id",
            "source_file",
            *EXPORTED_COLUMNS,
            f"{field_path('sent', 'payments')} AS payments",
            """CASE WHEN sent IS NULL THEN 'unreadable'
                    WHEN name IS NULL OR name = '' THEN 'no_name'
                    WHEN posting_date IS NULL THEN 'bad_date'
                    WHEN grand_total IS NULL THEN 'bad_total' END AS reason""",
            "if(reason IS NULL, NULL, body) AS body",
        )
    )


def filter_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.filter("reason IS NULL").drop("reason", "body")


def filter_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    return parsed_lines.filter("reason IS NOT NULL")


def explode_till_payments(valid_lines: DataFrame) -> DataFrame:
    """Explode `payments` into one row per till payment. Malformed elements yield a null mode and amount."""
    parsers = {"mode_of_payment": as_text, "amount": as_money}
    return (
        valid_lines.select(
            "name", F.posexplode(as_list("payments")).alias("place", "payment")
        )
        .withColumn("payment", as_object("payment", list(parsers)))
        .selectExpr(
            "name AS parent",
            "place + 1 AS position",
            f"'{SALES_INVOICE}' AS parenttype",
            "'payments' AS parentfield",
            "payment",
        )
        .withColumns(
            {
                name: parser(field_path("payment", name))
                for name, parser in parsers.items()
            }
        )
    )
