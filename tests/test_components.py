import random

from waiverwire.operators import components
from waiverwire.operators.components import connected_components
from waiverwire.steps import Steps


def smallest_reachable(nodes, edges):
    near = {n: set() for n in nodes}
    for a, b in edges:
        near[a].add(b), near[b].add(a)
    label = {}
    for start in sorted(nodes):
        ahead = [start]
        while ahead:
            node = ahead.pop()
            if node not in label:
                label[node] = start
                ahead += near[node]
    return label


def test_long_chains_stars_and_loops_need_few_rounds(spark, monkeypatch):
    rng = random.Random(3)
    names = rng.sample(range(-10**6, 10**6), 3000)
    chain, star, rest = names[:1500], names[1500:2000], names[2000:]
    edges = [*zip(chain, chain[1:]), *((star[0], n) for n in star[1:]), (star[3], star[3]), (star[0], star[1])]
    edges += [tuple(rng.sample(rest, 2)) for _ in range(450)]
    stored = []

    class Counted(Steps):
        def store(self, rows, name):
            stored.append(name)
            return super().store(rows, name)

    monkeypatch.setattr(components, "Steps", Counted)
    found = connected_components(spark.createDataFrame([(n,) for n in names], "node long"), spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(found) == len(names)
    assert {r.node: r.label for r in found} == smallest_reachable(names, edges)
    assert sum(name.startswith("component-labels") for name in stored) <= 12


def test_no_edges_and_no_nodes(spark):
    none = spark.createDataFrame([], "src string, dst string")
    assert [tuple(r) for r in connected_components(spark.createDataFrame([("a",), ("a",)], "node string"), none).collect()] == [("a", "a")]
    assert connected_components(spark.createDataFrame([], "node string"), none).collect() == []
