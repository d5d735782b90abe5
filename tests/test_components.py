"""Connected components against hand-made graphs."""

from quakeframe.operators import components
from quakeframe.operators.components import connected_components
from quakeframe.session import materialize


def _labels(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    return {r["node"]: r["component"] for r in connected_components(df).collect()}


def test_chain_star_loop_and_null_ends(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)] + [(499, 539)]
    got = _labels(spark, chain + star + [(7, 7), (8, None), (None, 9), (100, 101)])
    assert {got[i] for i in range(100, 161)} == {100}
    assert {got[i] for i in range(499, 540)} == {499}
    assert got[7] == 7 and 8 not in got and 9 not in got


def test_no_edges(spark):
    assert _labels(spark, []) == {}


def test_labels_are_saved_and_nothing_is_broadcast(spark):
    got = connected_components(spark.range(300).selectExpr("id AS src", "id + 1 AS dst"))
    assert got.where("component = 0").count() == 301
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_a_hub_and_its_neighbours_meet_in_one_pass(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "materialize", lambda df, job: written.append(job) or materialize(df, job))
    hub = connected_components(spark.range(3000).selectExpr("id AS src", "5000L AS dst"))
    assert hub.where("component = 0").count() == 3001
    assert written.count("pointers") == 1
