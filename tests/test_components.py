"""Test connected components against breadth-first search, with edges spread across multiple partitions."""

import random
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest

from tests.support import collect_tuples
from tillbook.operators import components
from tillbook.session import override_settings


def brute_force_roots(edges: list[tuple[str, str]]) -> list[tuple[str, str]]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        frontier = {start} - roots.keys()
        while frontier:
            roots |= dict.fromkeys(frontier, start)
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - roots.keys()
    return sorted((node, root) for node, root in roots.items() if node != root)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_handles_long_chains_hubs_and_cycles(spark, monkeypatch):
    rng = random.Random(3)
    chain = rng.sample([f"chain{n}" for n in range(600)], 600)
    edges = [
        *pairwise(chain),
        *[("hub5", f"hub{n}") for n in range(400)],
        *[
            (f"mesh{rng.randrange(150)}", f"mesh{rng.randrange(150)}")
            for _ in range(120)
        ],
        *[
            ("\N{GRINNING FACE}", "\N{REPLACEMENT CHARACTER}"),
            ("", "Z"),
            ("Z", ""),
            ("alone", "alone"),
        ],
    ]
    df = spark.createDataFrame(pa.table(dict(zip(["one", "other"], zip(*edges)))))
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 100)
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert sorted(
            collect_tuples(components.connected_components(df, "one", "other"))
        ) == brute_force_roots(edges)
