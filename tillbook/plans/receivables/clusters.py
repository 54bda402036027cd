"""Clusters of documents that must be reconciled together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.components import connected_components
from tillbook.operators.frames import cast_to_schema, union_all
from tillbook.operators.invoices import submitted_invoices
from tillbook.operators.materialize import broadcast_if_small, materialize
from tillbook.operators.payments import (
    invoice_allocations,
    get_submitted_order_allocations,
    sales_orders,
)
from tillbook.sources.books import Books, Source, open_books


def settlement_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of payment entries, invoices and orders linked by allocations.

    A cluster's ID is its minimum entry ID. Every edge has an entry at one end, so each invoice and order is
    first mapped to its minimum entry. Only the few entries that share a document then need to be connected,
    and a payout covering thousands of invoices is a single node.
    """
    edges = materialize(_build_entry_document_edges(open_books(spark, source)))
    document_anchors = materialize(
        union_all(
            edges, edges.selectExpr("entry", "'entry' AS kind", "entry AS document")
        )
        .groupBy("kind", "document")
        .agg(
            F.expr("min(entry) AS anchor"),
            F.expr("min(entry) != max(entry) AS is_shared"),
        )
    )
    entry_edges = edges.join(
        broadcast_if_small(document_anchors.filter("is_shared")), ["kind", "document"]
    )
    roots = broadcast_if_small(
        connected_components(entry_edges, "entry", "anchor").withColumnRenamed(
            "node", "anchor"
        )
    )
    members = document_anchors.join(roots, "anchor", "left").selectExpr(
        "*", "coalesce(root, anchor) AS cluster"
    )
    sizes = broadcast_if_small(
        members.groupBy("cluster").agg(F.expr("count(*) AS n_documents"))
    )
    return cast_to_schema(
        members.join(sizes, "cluster"),
        "kind string, document string, cluster string, n_documents bigint",
    )


def _build_entry_document_edges(books: Books) -> DataFrame:
    """Build edges from each submitted `entry` to the valid invoices and orders (`kind`, `document`) it references."""
    references = union_all(
        invoice_allocations(books).selectExpr(
            "entry",
            "stack(2, 'invoice', invoice, 'order', sales_order) AS (kind, document)",
        ),
        get_submitted_order_allocations(books).selectExpr(
            "entry", "'order' AS kind", "sales_order AS document"
        ),
    )
    valid_documents = union_all(
        submitted_invoices(books).selectExpr(
            "'invoice' AS kind", "invoice AS document"
        ),
        sales_orders(books).selectExpr("'order' AS kind", "sales_order AS document"),
    )
    return references.join(valid_documents, ["kind", "document"])
