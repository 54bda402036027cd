"""Verify candidates from a similarity index and compute connected components without materializing a pair table.

Each item is indexed in some posting lists (`listed`) and probes others (`probed`). A posting list is identified by
its leader, the smallest hash among neighbouring items, so the many lists in a neighbourhood share a few keys. Each
probing item is verified in a single group, keyed by its smallest leader (`home`). Items indexed in any list it
probes are sent to that group once. Large groups are split into tiles of bounded size. Each tile returns one row
per linked item, with its link count and the smallest id connected to it within the tile.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.components import connected_components
from tillbook.operators.frames import exprs, union_all
from tillbook.operators.materialize import broadcast_if_small, materialize

# Approximate limits on the item count and total `size` of each side of a tile.
TILE_ITEMS = 2048
TILE_SIZE = 400_000
# Smaller groups are also split to balance tasks: target items per split, and maximum splits per side.
_EVEN_ITEMS = 128
_EVEN_SIDES = 16

# Takes a tile and the row indices of its probing and indexed items, and returns a boolean matrix of linked pairs.
VerifyFn = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def deduplicate_by_digest(rows: DataFrame, *content_cols: str) -> DataFrame:
    """Return one row per non-null `digest`, with its smallest `id`, row count (`copies`) and shared `content_cols`."""
    return (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            *exprs(
                "min(id) AS id",
                "count(*) AS copies",
                *[f"first({name}) AS {name}" for name in content_cols],
            )
        )
    )


def with_components(
    rows: DataFrame, items: DataFrame, item_leaders: DataFrame, verify: VerifyFn
) -> DataFrame:
    """Add `n_links` and `component_id` to `rows` (id, digest, ...). Rows with a null digest are never linked.

    `items` is the output of `deduplicate_by_digest` for the rows and must include `size`. `item_leaders` holds each
    item's digest, size and the leader arrays `probed` and `listed`. A pair is found only if the greater item by
    (size, digest) probes a list containing the other. Exact duplicates are linked to each other. All three
    DataFrames are read repeatedly and should be materialized.
    """
    tile_links = materialize(
        _assign_tiles(item_leaders)
        .join(items, "digest")
        .groupBy("home", "probing_side", "listed_side")
        .applyInArrow(
            lambda tile: _link_tile(tile, verify),
            "digest binary, id long, reached long, n_links long",
        )
    )
    roots = connected_components(tile_links, "id", "reached").selectExpr(
        "node AS id", "root"
    )
    item_components = (
        items.select("digest", "id", "copies")
        .join(
            tile_links.groupBy("digest").agg(F.expr("sum(n_links) AS n_links")),
            "digest",
            "left",
        )
        .join(roots, "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
            "coalesce(root, id) AS component_id",
        )
    )
    return union_all(
        rows.join(broadcast_if_small(item_components), "digest"),
        rows.filter("digest IS NULL").selectExpr(
            "*", "0L AS n_links", "id AS component_id"
        ),
    )


def _assign_tiles(item_leaders: DataFrame) -> DataFrame:
    """Assign each item to its tiles, flagging whether it is on the probe side, the indexed side or both."""
    probe_items = item_leaders.filter("size(probed) > 0").withColumn(
        "home", F.array_min("probed")
    )
    routes = broadcast_if_small(
        probe_items.selectExpr("explode(probed) AS leader", "home").distinct()
    )
    indexed_items = item_leaders.selectExpr(
        "digest", "size", "explode(listed) AS leader"
    ).join(routes, "leader")
    assignments = union_all(
        probe_items.selectExpr("digest", "size", "home", "true AS probes"),
        indexed_items.selectExpr(
            "digest", "size", "home", "false AS probes"
        ).distinct(),
    )

    def n_splits_sql(predicate: str) -> str:
        return f"""int(ceil(greatest(
            sum(if({predicate}, greatest(size / {TILE_SIZE}, 1 / {TILE_ITEMS}), 0)),
            least(count_if({predicate}) / {_EVEN_ITEMS}, {_EVEN_SIDES}),
            1)))"""

    large_groups = (
        assignments.groupBy("home")
        .agg(
            *exprs(
                f"{n_splits_sql('probes')} AS n_probing",
                f"{n_splits_sql('NOT probes')} AS n_listed",
            )
        )
        .filter("n_probing > 1 OR n_listed > 1")
    )
    return (
        assignments.join(broadcast_if_small(large_groups), "home", "left")
        .fillna(1, ["n_probing", "n_listed"])
        .selectExpr(
            "*",
            "explode(sequence(0, if(probes, n_listed, n_probing) - 1)) AS other_side",
        )
        .repartition("digest")
        .groupBy(
            "digest",
            "home",
            F.expr(
                "if(probes, pmod(hash(digest), n_probing), other_side) AS probing_side"
            ),
            F.expr(
                "if(probes, other_side, pmod(hash(digest), n_listed)) AS listed_side"
            ),
        )
        .agg(*exprs("bool_or(probes) AS probes", "bool_or(NOT probes) AS is_listed"))
    )


def _link_tile(tile: pa.Table, verify: VerifyFn) -> pa.Table:
    probe_rows, indexed_rows = (
        np.flatnonzero(tile[flag_col].to_numpy())
        for flag_col in ("probes", "is_listed")
    )
    ranks = np.argsort(
        pc.sort_indices(
            tile, [("size", "ascending"), ("digest", "ascending")]
        ).to_numpy()
    )
    is_linked = ranks[probe_rows, None] > ranks[indexed_rows]
    if is_linked.any():
        is_linked &= verify(tile, probe_rows, indexed_rows)
    src, dst = np.nonzero(is_linked)
    src, dst = probe_rows[src], indexed_rows[dst]
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    min_ids = _min_connected_ids(ids, src, dst)
    return pa.table(
        {"digest": tile["digest"], "id": ids, "reached": min_ids, "n_links": n_links}
    ).filter(n_links > 0)


def _min_connected_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest id in each row's connected component, given edges between rows `src` and `dst`."""
    roots = np.arange(len(ids))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]
