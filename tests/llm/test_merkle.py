"""Merkle proofs against trees built in plain Python, over made-up records."""

import hashlib

import pytest
from pyspark.sql import functions as F

from gridloss.llm.merkle import folded, merkle_proofs, record_digest

SCHEMA = "doc_id long, source string, text string, digest int, tree string, position int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(nodes, run):
    """The top, and for each node its siblings level by level."""
    paths, below, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], nodes
    while len(level) > 1:
        cut = [range(at, min(at + run, len(level))) for at in range(0, len(level), run)]
        for part in cut:
            for i in part:
                for x in below[i]:
                    paths[x].append(("".join(level[j] for j in part if j < i), "".join(level[j] for j in part if j > i)))
        below = [[x for i in part for x in below[i]] for part in cut]
        level = [digest("".join(level[i] for i in part)) for part in cut]
    return level[0], paths


def expected(rows, run):
    groups = {}
    for row in sorted(rows, key=lambda r: ((r[1] or "").encode(), r[1] is not None, r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(leaf(row))
    groups = dict(sorted(groups.items(), key=lambda g: (g[0] is not None, (g[0] or "").encode())))
    trees = [tree(nodes, run) for nodes in groups.values()]
    root, above = tree([top for top, _ in trees], run)
    return sorted(
        (x, top, root, tuple(path + up)) for nodes, (top, paths), up in zip(groups.values(), trees, above) for x, path in zip(nodes, paths)
    )


@pytest.mark.parametrize("run, groups", [(16, 3), (2, 9), (3, 1)])
def test_proofs_equal_a_plain_tree(spark, run, groups):
    names = [None, "é", "z", "Z", "", "a", "b", "ab", "日"][:groups]
    rows = [(i, names[min(i % 50, groups - 1)], "Té" * (i % 7), 1, "x", i) for i in range(300)]
    rows += [(None, names[0], None, None, None, None)] * 2 + [(7, names[-1], "", 1, "y", 2), (900, "alone", "long " * 40000, 1, "y", 2)]
    proofs = merkle_proofs(spark.createDataFrame(rows, SCHEMA).repartition(5), record_digest("doc_id", "source", "text"), "source", "doc_id", run)
    assert proofs.select("record.*").columns == ["doc_id", "source", "text", "digest", "tree", "position"]
    changed = record_digest("record.doc_id", "record.source", F.concat("record.text", F.lit("!")))
    found = proofs.withColumns({"same": folded("leaf"), "changed": folded(changed)}).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in found) == expected(rows, run)
    assert all(r.same == r.root and (r.changed != r.root or r.record.text is None) for r in found)


def test_one_record_and_none(spark):
    one = spark.createDataFrame([(1, None, None, 1, "x", 1)], SCHEMA)
    found = merkle_proofs(one, record_digest("doc_id", "source", "text"), "source", "doc_id")
    row = found.first()
    assert row.leaf == row.subroot == row.root == digest("1:1--") and row.path == []
    assert merkle_proofs(one.limit(0), record_digest("doc_id"), "source", "doc_id").count() == 0
