"""Tests for per-iteration shuffle volume as community detection converges."""

from itertools import combinations
from unittest.mock import patch

from claimflow.operators import communities
from claimflow.storage.scratch import materialize
from tests.builders import frame
from tests.traffic import LARGE_UNSKEWED_SETTINGS, traffic


def test_edges_of_converged_nodes_are_not_reshuffled(spark, configure):
    cliques = [
        (f"{group}-{a}", f"{group}-{b}", 1)
        for group in range(4)
        for a, b in combinations(range(100), 2)
    ]
    chain = [(f"chain-{i}", f"chain-{i + 1}", i + 1) for i in range(12)]
    edges = materialize(
        frame(spark, "src string, dst string, weight long", cliques + chain)
    )
    # Nodes that change community fit under the broadcast threshold, but the full node set does not.
    configure(LARGE_UNSKEWED_SETTINGS | {"spark.claimflow.broadcastBytes": "3000"})
    with patch.object(
        communities, "_move", wraps=communities._move
    ) as move_spy, traffic(spark) as metrics:
        assignments = communities.detect_communities(edges).collect()
    assert (
        len(
            {
                (row.node[0], row.community)
                for row in assignments
                if row.node[0].isdigit()
            }
        )
        == 4
    )
    assert 0 < metrics["rows"] < 0.75 * move_spy.call_count * 2 * len(cliques)
