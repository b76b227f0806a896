"""Connected components, in one task and spread over all, against a plain search."""

from __future__ import annotations

import random

import pytest

from reportburst.llm.components import connected_components


def plain(links):
    group = {x: x for pair in links for x in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("one_task_edges", [0, 10**6])
def test_components_match_a_plain_search(spark, one_task_edges):
    pick = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    star = [(2**60 + 5, 2**60 + 10 + i) for i in range(30)]
    loose = [(pick.randrange(90), pick.randrange(90)) for _ in range(60)]
    links = [p for p in chain + star + star + loose if p[0] != p[1]]
    pick.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), one_task_edges).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == plain(links)


@pytest.mark.parametrize("one_task_edges", [-1, 10**6])
def test_no_links_give_no_components(spark, one_task_edges):
    assert connected_components(spark.createDataFrame([], "a long, b long"), one_task_edges).isEmpty()
