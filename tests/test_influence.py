"""Influence in a network, against plain repeated rounds over lists."""

from __future__ import annotations

import random

import pytest

from tideway.operators.influence import network_influence


def plain_influence(links: list[tuple[str, str]], damping: float) -> dict[str, float]:
    nodes = sorted({n for link in links for n in link})
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    out = {n: [b for a, b in links if a == n] for n in nodes}
    for _ in range(400):
        idle = sum(rank[n] for n in nodes if not out[n])
        new = dict.fromkeys(nodes, (1 - damping + damping * idle) / len(nodes))
        for n in nodes:
            for b in out[n]:
                new[b] += damping * rank[n] / len(out[n])
        rank = new
    return rank


def test_influence_equals_plain_rounds(spark):
    # Made-up names: a ring, a star with one hub, an end that links to nobody, one that links to itself, and repeats.
    rng = random.Random(7)
    links = [(f"r{k}", f"r{(k + 1) % 5}") for k in range(5)] + [(f"s{k}", "hub") for k in range(30)]
    links += [("hub", "end"), ("r1", "hub"), ("self", "self"), ("self", "r0")] + [(f"s{rng.randrange(30)}", f"s{rng.randrange(30)}") for _ in range(40)]
    links += links[:8]
    want = plain_influence(links, 0.85)
    frame = spark.createDataFrame(links, "source string, target string")
    found = {r["node"]: r for r in network_influence(frame).collect()}
    assert {n: r["influence"] for n, r in found.items()} == pytest.approx(want, rel=1e-6)
    assert sum(r["influence"] for r in found.values()) == pytest.approx(1)
    assert (found["hub"]["links_out"], found["hub"]["links_in"]) == (1, sum(b == "hub" for _, b in links)) and found["end"]["links_out"] == 0


def test_no_links_give_no_rows(spark):
    assert network_influence(spark.createDataFrame([], "source string, target string")).count() == 0
