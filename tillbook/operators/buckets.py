"""Bucket invoices and till payments on their join key, for jobs that build several reports from them."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame

from tillbook.operators.payments import prefilter_payments
from tillbook.session import get_shared_folder
from tillbook.sources.books import Books


def write_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Write `df` to the shared folder bucketed by `key` and read it back, avoiding later shuffles on that key."""
    spark = df.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=f"{get_shared_folder(spark)}/{table_name}",
        compression="zstd",
    )
    try:
        return spark.table(table_name)
    finally:
        # Dropping an external table keeps its files, and the DataFrame stays readable without the catalog entry.
        spark.sql(f"DROP TABLE {table_name}")


def bucket_books(books: Books, is_filtered: bool = False) -> Books:
    """Return `books` with invoices and till payments bucketed by invoice and pruned to the columns reports use.

    Set `is_filtered` if the invoice table has been filtered, so that `prefilter_payments` is applied first.
    """
    n_buckets = books.n_partitions
    invoices = write_bucketed(
        books.table("invoices").drop("modified"), "name", n_buckets
    )
    if is_filtered:
        books = prefilter_payments(books, invoices.selectExpr("name AS invoice"))
    till_payments = write_bucketed(
        books.table("till_payments").drop("name"), "parent", n_buckets
    )
    return replace(
        books.replacing(invoices=invoices, till_payments=till_payments),
        n_buckets=n_buckets,
    )
