"""Store report display labels and links as column metadata."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Foreign key columns and the tables they reference.
LINK_TARGETS = {"invoice": "invoices", "branch": "branches", "pos_profile": "branches"}


def apply_column_labels(
    df: DataFrame, schema: str, labels: Mapping[str, str]
) -> DataFrame:
    """Cast `df` to a DDL schema, adding `label` metadata to each column and `link` metadata to foreign keys."""

    def with_metadata(field: StructField) -> StructField:
        link = {"link": LINK_TARGETS[field.name]} if field.name in LINK_TARGETS else {}
        return StructField(
            field.name, field.dataType, metadata={"label": labels[field.name], **link}
        )

    return df.to(
        StructType([with_metadata(field) for field in StructType.fromDDL(schema)])
    )


def with_labels_as_names(df: DataFrame) -> DataFrame:
    """Rename each labelled column to its display label."""
    return df.toDF(*[field.metadata.get("label", field.name) for field in df.schema])
