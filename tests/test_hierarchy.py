"""Management chains against a step-by-step walk."""

import random

from stocktake import jobs
from tests.helpers import write_sources


def _walk(parents):
    out = {}
    for start in parents:
        seen, node, steps = {start}, start, 0
        while True:
            parent = parents[node]
            if parent is None or parent == node:
                out[start] = ("ok", node, steps)
                break
            if parent not in parents:
                out[start] = ("orphan", None, None)
                break
            if parent in seen:
                out[start] = ("cycle", None, None)
                break
            seen.add(parent)
            node, steps = parent, steps + 1
    return out


def test_chains_match_walk(spark, scratch):
    rnd = random.Random(3)
    parents = {1: None}
    for e in range(2, 300):
        r = rnd.random()
        if r < 0.02:
            parents[e] = None
        elif r < 0.04:
            parents[e] = 10 ** 12 + e   # manager who does not exist
        elif r < 0.06:
            parents[e] = e              # own manager
        else:
            parents[e] = rnd.randint(1, e - 1)
    parents[300], parents[301] = 301, 300   # two name each other
    parents[302] = 300                      # leads into the loop
    long_chain = list(range(400, 480))      # a long chain
    parents[400] = 1
    for a, b in zip(long_chain[1:], long_chain):
        parents[a] = b
    rows = [(e, f"F{e}", f"L{e}", p) for e, p in parents.items()]
    root = write_sources(spark, scratch, [], [], rows, [])
    got = {r.employee_id: (r.status, r.top_manager_id, r.depth)
           for r in jobs.manager_hierarchy(spark, root).collect()}
    assert got == _walk(parents)
