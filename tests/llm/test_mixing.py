import random
from collections import Counter
from itertools import product

import pytest

from tests.llm.corpora import create_df
from tests.support import collect_dicts, collect_tuples
from tillbook.llm.mixing import explode_mixture, plan_mixture
from tillbook.llm.queries import production_mixture
from tillbook.llm.token_flow import (
    COST_STEPS,
    allocate_capped_targets,
    min_cost_max_flow,
)


def test_excess_is_redistributed_until_all_targets_are_within_limits():
    limits = {"a": 10, "b": 55, "c": 500, "d": 0, "e": 9}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5, "e": 0}
    assert allocate_capped_targets(limits, weights, 100) == {
        "a": 10,
        "b": 55,
        "c": 35,
        "d": 0,
        "e": 0,
    }


def test_min_cost_max_flow_matches_brute_force():
    patterns = ["a", "ab", "bc", "c"]
    arcs = [
        (pattern_id, source)
        for pattern_id, pattern in enumerate(patterns)
        for source in pattern
    ]
    for seed in range(12):
        rng = random.Random(seed)
        sizes, quotas = [rng.randint(1, 2) for _ in patterns], {
            source: rng.randint(0, 4) for source in "abc"
        }

        def score_flow(amounts):
            outflow, inflow = Counter(), Counter()
            for (pattern_id, source), amount in zip(arcs, amounts):
                outflow[pattern_id] += amount
                inflow[source] += amount
            is_feasible = all(outflow[i] <= 2 * sizes[i] for i in outflow) and all(
                inflow[s] <= quotas[s] for s in quotas
            )
            return (
                is_feasible,
                sum(amounts),
                -sum(
                    unit * COST_STEPS // sizes[i]
                    for i in outflow
                    for unit in range(outflow[i])
                ),
            )

        flows = min_cost_max_flow(patterns, sizes, quotas, max_passes=2)
        best_score = max(
            map(score_flow, product(*[range(quotas[source] + 1) for _, source in arcs]))
        )
        assert (
            score_flow([flows[pattern_id][source] for pattern_id, source in arcs])
            == best_score
        )


def test_overlapping_sources_meet_targets_with_minimal_oversampling(spark):
    """All shared documents are assigned to `rare`, because `common` can meet its target without them."""
    memberships = (
        [["common"]] * 600
        + [["rare", "common", "rare"]] * 200
        + [["rare"]] * 100
        + [[], None] * 50
    )
    docs = create_df(
        spark, list(enumerate(memberships)), "doc_id long, source array<string>"
    ).selectExpr("*", "10 AS n")
    plan_df = plan_mixture(docs, {"common": 1, "rare": 1}, budget=0.9, size_col="n")
    sampled_rows = collect_tuples(
        explode_mixture(plan_df).select("doc_id", "taken_for")
    )
    assert Counter(source for _, source in sampled_rows) == pytest.approx(
        {"common": 450, "rare": 450}, abs=1
    )
    assert all(doc_id < 600 for doc_id, source in sampled_rows if source == "common")
    copy_counts = Counter(doc_id for doc_id, _ in sampled_rows)
    assert {copy_counts[doc_id] for doc_id in range(600)} == {0, 1}
    assert {copy_counts[doc_id] for doc_id in range(600, 900)} == {1, 2}


def test_each_source_is_within_half_a_document_of_target_regardless_of_partitioning(
    spark, as_if_huge
):
    rng = random.Random(1)
    rows = [
        (i, rng.choice(["hot", "hot", "B", "a", "é", None]), "w " * rng.randint(0, 40))
        for i in range(900)
    ]
    docs = create_df(spark, rows, "doc_id long, source string, text string")
    actual = collect_dicts(production_mixture(docs))
    sampled_word_counts = Counter()
    targets = {row["source"]: row["quotas"][0]["target"] for row in actual}
    for row in actual:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_word_counts[row["source"]] += row["taken"]
    assert sampled_word_counts == pytest.approx(targets, abs=20.5)
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in actual)
    )
    repartitioned_plan_df = production_mixture(docs.repartition(5)).select(
        "doc_id", "taken"
    )
    assert dict(collect_tuples(repartitioned_plan_df)) == {
        row["doc_id"]: row["taken"] for row in actual
    }


def test_weights_use_code_point_order_nulls_last_with_edge_case_rows(spark):
    rows = [
        (None, source, "w " * 10, "clash")
        for source in ("a", "B", None, "c")
        for _ in range(13)
    ]
    rows += [(1, "c", None, "clash"), (2, "c", "", "clash")]
    docs = create_df(
        spark, rows, "doc_id long, source string, text string, size string"
    ).selectExpr("*", "1 AS pattern")
    plan_df = plan_mixture(docs, lambda sources: [5, 2, 1, 5])
    assert plan_df.columns == [*docs.columns, "quotas", "taken_for", "taken"]
    assert dict(collect_tuples(plan_df.groupBy("source").sum("taken"))) == {
        "B": 200,
        "a": 80,
        "c": 40,
        None: 200,
    }


def test_handles_empty_input_and_null_text(spark):
    schema = "doc_id long, source string, text string"
    assert collect_tuples(production_mixture(create_df(spark, [], schema))) == []
    assert collect_tuples(
        production_mixture(create_df(spark, [(1, "a", None)], schema)).select(
            "size", "taken"
        )
    ) == [(0, 0)]
