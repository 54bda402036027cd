"""Input table schemas and schema validation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

TEXT = StringType()
FLAG = IntegerType()
SERIAL = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)

# Values of `docstatus`; 0 is a draft.
SUBMITTED = 1
CANCELLED = 2

# Document types referenced by till payments and allocations.
SALES_INVOICE = "Sales Invoice"
SALES_ORDER = "Sales Order"


class SourceError(ValueError):
    """Raised when a source cannot provide a table with its declared schema."""


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def to_ddl(columns: Mapping[str, DataType]) -> str:
    """Format columns as a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type.simpleString()}" for name, data_type in columns.items()
    )


def table_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return to_ddl({field.name: field.dataType for field in SCHEMAS[table]})


INVOICE_COLUMNS = {
    "name": TEXT,
    "customer": TEXT,
    "pos_profile": TEXT,
    "posting_date": DATE,
    "posting_time": TEXT,
    "docstatus": FLAG,
    "is_pos": FLAG,
    "is_return": FLAG,
    "grand_total": MONEY,
    "paid_amount": MONEY,
    "change_amount": MONEY,
    "modified": TIMESTAMP,
}

ACCOUNTING_TABLES = {
    "invoices": _table(**INVOICE_COLUMNS),
    "till_payments": _table(
        name=TEXT,
        parent=TEXT,
        parenttype=TEXT,
        parentfield=TEXT,
        mode_of_payment=TEXT,
        amount=MONEY,
    ),
    "payment_entries": _table(
        name=TEXT,
        docstatus=FLAG,
        payment_type=TEXT,
        posting_date=DATE,
        mode_of_payment=TEXT,
    ),
    "allocations": _table(
        parent=TEXT,
        reference_doctype=TEXT,
        reference_name=TEXT,
        allocated_amount=MONEY,
        advance_voucher_type=TEXT,
        advance_voucher_no=TEXT,
    ),
    "sales_orders": _table(name=TEXT, customer=TEXT, set_warehouse=TEXT),
    "payment_modes": _table(name=TEXT, type=TEXT),
    "branches": _table(name=TEXT, warehouse=TEXT),
    "branch_users": _table(parent=TEXT, user=TEXT),
}

FEEDS = {
    "invoice_changes": _table(change_id=SERIAL, op=TEXT, **INVOICE_COLUMNS),
    "invoice_exports": _table(line_id=SERIAL, source_file=TEXT, body=TEXT),
    "report_requests": _table(
        request_id=SERIAL,
        report=TEXT,
        requested_by=TEXT,
        requested_at=TIMESTAMP,
        from_date=DATE,
        to_date=DATE,
        pos_profile=TEXT,
    ),
}

SCHEMAS = ACCOUNTING_TABLES | FEEDS

# Source types accepted for each declared type. Floating-point types cannot represent money exactly.
_COMPATIBLE_TYPES = {
    TEXT: (StringType, VarcharType, CharType),
    FLAG: (IntegralType, BooleanType),
    SERIAL: (IntegralType,),
    DATE: (DateType,),
    TIMESTAMP: (TimestampNTZType,),
    MONEY: (DecimalType, IntegralType),
}


def conform_to_schema(df: DataFrame, table: str, from_text: bool = False) -> DataFrame:
    """Validate `df` against the schema of `table`, then select and cast the declared columns.

    A missing column or incompatible type raises `SourceError` immediately. A value that cannot be cast
    losslessly fails the job that reads it, rather than being silently rounded or nulled. Set `from_text`
    for formats that read every column as a string.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS[table]:
        source_type = source_types.get(field.name)
        if source_type is None:
            errors.append(f"column {field.name} is missing")
        elif not isinstance(source_type, _COMPATIBLE_TYPES[field.dataType]) and not (
            from_text and source_type == TEXT
        ):
            errors.append(
                f"column {field.name} is {source_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SourceError(f"table {table} cannot be used: {'; '.join(errors)}")
    return df.select(
        [
            _cast_or_raise(table, field, source_types[field.name])
            for field in SCHEMAS[table]
        ]
    )


def _cast_or_raise(
    table: str, field: StructField, source_type: DataType
) -> Column | str:
    if source_type == field.dataType:
        return field.name
    value = F.col(field.name)
    converted = value.try_cast(field.dataType)
    is_lossless = (
        converted == value.try_cast("decimal(38,20)")
        if field.dataType == MONEY
        else converted.isNotNull()
    )
    error_prefix = f"{table}.{field.name} holds a value that is no {field.dataType.simpleString()}: "
    return (
        F.when(value.isNull() | is_lossless, converted)
        .otherwise(F.raise_error(F.concat(F.lit(error_prefix), value.cast("string"))))
        .alias(field.name)
    )
