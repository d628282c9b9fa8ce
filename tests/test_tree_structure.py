"""The tree structure check against a plain-Python walk of each tree."""

from collections import Counter, defaultdict

import pandas as pd
import pytest

from jobsift.operators import importance
from tests.conftest import tables


def brute(nodes: pd.DataFrame) -> dict:
    trees = defaultdict(list)
    for r in nodes.itertuples():
        trees[(r.fold, r.treeID)].append(r.nodeData)
    out = {}
    for key, rows in trees.items():
        ids = [n["id"] for n in rows]
        internal = [n for n in rows if n["leftChild"] >= 0]
        leaves = len(rows) - len(internal)
        present = set(ids)
        children = defaultdict(list)
        for n in rows:
            if n["leftChild"] >= 0:
                children[n["id"]].append((n["leftChild"], n["rightChild"]))
        parents = Counter()
        refs_ok = True
        for n in internal:
            for c in (n["leftChild"], n["rightChild"]):
                parents[c] += 1
            if n["rightChild"] < 0 or n["leftChild"] not in present or n["rightChild"] not in present:
                refs_ok = False
        depth, level, d = 0, [0] if 0 in present else [], 0
        while level and d < 64:
            nxt = [c for i in level for pair in children.get(i, []) for c in pair if c in present]
            nxt = [c for c in nxt for _ in range(ids.count(c))]
            if not nxt:
                break
            d += 1
            depth, level = d, nxt
        well = (len(set(ids)) == len(ids) and 0 in present and refs_ok
                and all(parents[i] == 1 for i in ids if i != 0)
                and len(internal) == leaves - 1)
        out[key] = (len(rows), len(internal), leaves, depth, well)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tree_structure(spark, folder):
    d = tables(folder)
    got = {(r.fold, r.treeID): (r.nodes, r.internal, r.leaves, r.depth, r.well_formed)
           for r in importance.tree_structure(
               spark.read.parquet(f"{d}/model_nodes.parquet")).collect()}
    assert got == brute(pd.read_parquet(f"{d}/model_nodes.parquet"))
