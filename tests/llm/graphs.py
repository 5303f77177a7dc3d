"""Components by plain union-find, to compare with."""

from __future__ import annotations


def components(nodes, links) -> dict:
    """The smallest node reachable from each node."""
    up = {node: node for node in nodes}

    def top(node):
        while up[node] != node:
            node = up[node]
        return node

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    return {node: top(node) for node in nodes}
