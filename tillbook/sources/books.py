"""Access to a chain's accounting tables as DataFrames, together with its business rules."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.session import compute_num_partitions
from tillbook.sources.origins import Folder, Origin

# Maximum file size for broadcasting the branch and payment mode lookup tables.
MAX_LOOKUP_BYTES = 4 << 20
# A task can sort, join and aggregate this many invoices and their payments in a few hundred megabytes.
INVOICES_PER_TASK = 200_000

# A DataFrame that replaces a table, or a factory that is called only if the table is accessed.
TableOverride = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class Books:
    """Input tables and rules for a job. Tables are loaded lazily, so unused ones need not exist."""

    spark: SparkSession
    origin: Origin
    rules: Rules = DEFAULT_RULES
    substitutes: Mapping[str, TableOverride] = field(default_factory=dict)
    # Estimates the number of invoices in use when a full table count would overestimate it or be too slow.
    count_invoices: Callable[[], int] | None = None
    # Bucket count, if invoices and till payments are bucketed by invoice name.
    n_buckets: int | None = None
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @cached_property
    def n_partitions(self) -> int:
        """The partition count for per-invoice processing. It scales with data volume to keep task size bounded."""
        count_fn = self.count_invoices or self.table("invoices").count
        return self.n_buckets or compute_num_partitions(
            self.spark, count_fn(), INVOICES_PER_TASK
        )

    def table(self, name: str) -> DataFrame:
        """Return a table with its declared schema."""
        if name not in self._opened:
            df_or_factory = (
                self.substitutes[name]
                if name in self.substitutes
                else self.origin.read(self.spark, name)
            )
            self._opened[name] = (
                df_or_factory
                if isinstance(df_or_factory, DataFrame)
                else df_or_factory()
            )
        return self._opened[name]

    def lookup(self, name: str) -> DataFrame:
        """Return a lookup table, with a broadcast hint only if it is known to be small."""
        df = self.table(name)
        size_bytes = (
            None if name in self.substitutes else self.origin.size(self.spark, name)
        )
        return (
            F.broadcast(df)
            if size_bytes is not None and size_bytes <= MAX_LOOKUP_BYTES
            else df
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, in arrival order."""
        return self.origin.stream(self.spark, name, files_per_batch)

    def streaming(self, *names: str, files_per_batch: int | None = None) -> "Books":
        """Return a copy that reads the named tables as streams."""
        return self.replacing(
            **{name: self.stream(name, files_per_batch) for name in names}
        )

    def replacing(self, **tables: TableOverride) -> "Books":
        """Return a copy with the given tables overridden."""
        books = replace(self, substitutes={**self.substitutes, **tables})
        books._opened.update(
            {name: df for name, df in self._opened.items() if name not in tables}
        )
        return books

    def counting(self, count_invoices: Callable[[], int]) -> "Books":
        """Return a copy that uses `count_invoices` to estimate the number of invoices in use."""
        books = replace(self, count_invoices=count_invoices)
        books._opened.update(self._opened)
        return books


Source = Books | Origin | str | PathLike


def open_books(spark: SparkSession, source: Source) -> Books:
    """Resolve `source` to `Books`, pinning its version. A path is read as a directory of Parquet tables."""
    if isinstance(source, Books):
        return replace(source, origin=source.origin.pinned(spark))
    return Books(
        spark,
        source.pinned(spark) if isinstance(source, Origin) else Folder(str(source)),
    )
