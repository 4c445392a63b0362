import random

from commerce_spark.llm.components import connected_components


def _expected(links):
    groups = {}
    for a, b in links:
        if a != b:
            both = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(both, both))
    return {node: min(group) for node, group in groups.items()}


def test_components_of_random_graphs_and_a_long_chain(spark):
    draw = random.Random(3)
    some = [(draw.randrange(60), draw.randrange(60)) for _ in range(45)]
    for links in (some, [(i, i + 1) for i in range(40)], [(0, i) for i in range(9)], [(5, 5)], some + some):
        found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
        assert len(found) == len({r.node for r in found})
        assert {r.node: r.component for r in found} == _expected(links)


def test_no_links_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
