from __future__ import annotations

import random
from itertools import pairwise

import pytest

from tests.llm.support import many_tasks, reference_component_ids
from tests.support import make_df, collect_sorted
from wardcast.llm import components


@pytest.mark.parametrize("links_in_memory", [500_000, 40])
def test_star_edges_match_reference_for_chain_hub_and_random_graphs(
    spark, monkeypatch, links_in_memory
):
    monkeypatch.setattr(components, "_LINKS_IN_MEMORY", links_in_memory)
    rng = random.Random(0)
    chain_edges = list(pairwise(rng.sample(range(-150, 150), 300)))
    hub_edges = [(2**62, node) for node in range(1000, 1300)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = rng.sample(chain_edges + hub_edges + random_edges + [(5000, 5000)] * 2, 801)
    with many_tasks(spark, 5):
        star_edges = collect_sorted(
            components.compute_star_edges(make_df(spark, "a long, b long", edges))
        )
    roots = reference_component_ids({node for edge in edges for node in edge}, edges)
    assert star_edges == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
