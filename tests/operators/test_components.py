import random

import pytest

from layover.operators.components import connected_components
from layover.storage.scratch import store
from tests.support.brute_force import group_by_label, find_connected_components
from tests.support.results import get_physical_plan, collect_sorted_rows

_rng = random.Random(7)
GRAPHS = {
    "none": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3), (4, 4), (4, 5)],
    "long chain": [(node, node + 1) for node in range(600)],
    "star": [(0, node) for node in range(1, 500)],
    "random": [(_rng.randrange(400), _rng.randrange(400)) for _ in range(260)],
}


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_components_match_brute_force_search(spark, links):
    labels = collect_sorted_rows(
        connected_components(spark.createDataFrame(links, "node long, other long"))
    )
    expected = find_connected_components(links)
    assert group_by_label(labels) == expected
    assert len(labels) == sum(map(len, expected))
    assert all(dict(labels)[component] == component for _, component in labels)


def test_high_degree_node_triggers_skew_join_optimization(
    spark, setting, monkeypatch, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1000")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1000")
    executed_plans = []

    def capture_plan_and_store(df, label):
        df.collect()
        executed_plans.append(get_physical_plan(df, capsys))
        return store(df, label)

    monkeypatch.setattr("layover.operators.components.store", capture_plan_and_store)
    connected_components(
        spark.range(1, 5000, 1, 4).selectExpr("0L AS node", "id AS other")
    )
    assert any("skew=true" in plan for plan in executed_plans)
