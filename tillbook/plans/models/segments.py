"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.classify import is_named_customer
from tillbook.operators.frames import exprs, cast_to_schema
from tillbook.operators.invoices import get_submitted_sales
from tillbook.operators.materialize import materialize_with_metrics
from tillbook.periods import PERIOD_END, DateLike, as_date
from tillbook.sources.books import Books, Source, open_books

SEGMENT_SCHEMA = "customer string, recency_days int, n_invoices bigint, spend decimal(28,2), segment int"

MEASURES = ("recency_days", "n_invoices", "spend")
CUSTOMERS_PER_TASK = 200_000
MIN_TASKS = 4

Centre = Sequence[float]


def customer_segments(
    spark: SparkSession, source: Source, as_of: DateLike = PERIOD_END, segments: int = 5
) -> DataFrame:
    """Cluster named customers by purchase recency, frequency and spend.

    Segments are numbered from 1 in ascending order of mean spend. No segment is empty, and fewer than
    `segments` are returned only if there are too few distinct feature vectors. The result is deterministic.
    """
    if segments < 2:
        raise ValueError("there must be at least two segments")
    stat_exprs = {
        f"{stat}_{name}": f"{stat}(log1p({name}))"
        for name in MEASURES
        for stat in ("avg", "stddev_pop")
    }
    customers, metrics = materialize_with_metrics(
        _compute_rfm_features(open_books(spark, source), as_date(as_of)),
        n_customers="count(*)",
        **stat_exprs,
    )
    feature_exprs = _build_standardised_features(metrics)
    if not feature_exprs:
        return cast_to_schema(customers.selectExpr("*", "1 AS segment"), SEGMENT_SCHEMA)

    points = customers.selectExpr("*", f"array({', '.join(feature_exprs)}) AS point")
    centres, indices_by_spend = _fill_empty_segments(
        points, _fit_kmeans(points, segments, metrics["n_customers"]), segments
    )
    segment = F.array_position(F.lit(indices_by_spend), F.col("nearest.centre"))
    return cast_to_schema(
        _with_nearest_centre(points, centres).withColumn("segment", segment),
        SEGMENT_SCHEMA,
    )


def _compute_rfm_features(books: Books, as_of: date) -> DataFrame:
    return (
        get_submitted_sales(books)
        .filter(f"grand_total > 0 AND posting_date <= DATE '{as_of}'")
        .filter(is_named_customer("customer", books.rules))
        .groupBy("customer")
        .agg(
            *exprs(
                f"datediff(DATE '{as_of}', max(posting_date)) AS recency_days",
                "count(*) AS n_invoices",
                "sum(grand_total) AS spend",
            )
        )
    )


def _build_standardised_features(stats: dict) -> list[str]:
    """Build SQL expressions that log-transform each non-constant measure and scale it to mean 0 and variance 1.

    The statistics are rounded because their last digits depend on task completion order.
    """
    rounded_stats = {name: round(value or 0, 9) for name, value in stats.items()}
    return [
        f"(log1p({name}) - {rounded_stats[f'avg_{name}']}D) / {stddev}D"
        for name in MEASURES
        if (stddev := rounded_stats[f"stddev_pop_{name}"])
    ]


def _fit_kmeans(points: DataFrame, n_segments: int, n_customers: int) -> list[Centre]:
    """Fit k-means and return the cluster centres.

    Seeded initialisation depends on partitioning and row order, so both are derived from the data.
    """
    training_data = (
        points.repartition(
            max(MIN_TASKS, n_customers // CUSTOMERS_PER_TASK), "customer"
        )
        .sortWithinPartitions("customer")
        .select(array_to_vector("point").alias("features"))
    )
    model = KMeans(k=n_segments, seed=1, maxIter=100, tol=0.01).fit(training_data)
    return [centre.round(9).tolist() for centre in model.clusterCenters()]


def _with_nearest_centre(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add a `nearest` struct with the index of the closest `centre` and the squared `distance` to it."""
    candidates = [
        f"struct({' + '.join(f'pow(point[{axis}] - ({value}D), 2)' for axis, value in enumerate(centre))}"
        f" AS distance, {index} AS centre)"
        for index, centre in enumerate(centres)
    ]
    return points.selectExpr(
        "*", f"array_min(array({', '.join(candidates)})) AS nearest"
    )


def _fill_empty_segments(
    points: DataFrame, centres: list[Centre], n_segments: int
) -> tuple[list[Centre], list[int]]:
    """Reseed empty clusters, and return the final centres and their indices sorted by mean customer spend.

    k-means can finish with too few non-empty clusters. The point farthest from its centre then becomes a new
    centre, until there are enough clusters or each one contains only identical points.
    """
    while True:
        clusters = (
            _with_nearest_centre(points, centres)
            .groupBy("nearest.centre")
            .agg(
                *exprs(
                    "avg(spend) AS spend",
                    "min(point) != max(point) AS is_mixed",
                    "max(struct(nearest.distance, point)) AS farthest",
                )
            )
            .collect()
        )
        farthest_points = [row.farthest for row in clusters if row.is_mixed]
        if len(clusters) == n_segments or not farthest_points:
            return centres, [
                index
                for _, index in sorted((row.spend, row.centre) for row in clusters)
            ]
        centres = [
            centres[index] for index in sorted(row.centre for row in clusters)
        ] + [max(farthest_points).point]
