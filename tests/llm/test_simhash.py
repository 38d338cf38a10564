"""Fingerprints and near-duplicate groups against brute force over made-up texts."""

import random
import re

import numpy as np
import pytest
import xxhash

from gridloss.llm.components import connected_components
from gridloss.llm.simhash_dedup import (
    bit_ranges,
    fingerprint,
    near_duplicates,
    near_links,
    one_of_each,
    ranges_for,
    search_trees,
    simhash_groups,
    tree_visits,
)

SCHEMA = "doc_id long, text string, fingerprint string, text_hash int"


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(pairs, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not changed:
            return root
    return root


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "a b c", "A b C d", "Été É x\x0by\x0cz a b", "w " * 40000, "aé " * 9 + "  b"])
def test_fingerprint(text):
    assert fingerprint((text or "").encode()) == slow_fingerprint(text)


@pytest.mark.parametrize("parts, leaf_rows, depth", [(None, 20_000, None), (3, 20_000, 5), (1, 50, 3), (None, 30, 2)])
def test_links_connect_exactly_the_near_fingerprints(spark, parts, leaf_rows, depth):
    r = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        x = r.getrandbits(64)
        for _ in range(r.randint(1, 8)):
            values.add(x)
            for _ in range(r.randint(1, 5)):
                x ^= 1 << r.randint(0, 63)
    values = [int(v) for v in np.array(sorted(values), np.uint64).view(np.int64)]
    pairs = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    links = near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4, parts, leaf_rows, depth)
    found = {x.node: x.component for x in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == slow_groups(pairs, values)


@pytest.mark.parametrize("joined", [1, 2, 3, 4])
def test_some_tree_sees_near_fingerprints_as_equal(joined):
    rng = np.random.default_rng(joined)
    trees, radius = bit_ranges(4, 4 + joined, joined)
    values = rng.integers(0, 1 << 64, 2000, np.uint64)
    other = values.copy()
    for _ in range(4):
        other ^= np.uint64(1) << rng.integers(0, 64, 2000, np.uint64)
    a, b = (tree_visits(v, trees, radius, 0) for v in (values, other))
    assert radius == 0 and np.any([x[0][np.argsort(x[1])] == y[0][np.argsort(y[1])] for x, y in zip(a, b, strict=True)], 0).all()


def test_comparisons_do_not_grow_with_the_table():
    for count in (5_000, 20_000, 80_000, 320_000):
        values = np.random.default_rng(1).integers(0, 1 << 64, count, np.uint64)
        trees, radius = bit_ranges(4, *ranges_for(count, 4))
        met = sum((np.unique(keys, return_counts=True)[1] ** 2).sum() - count for keys, *_ in tree_visits(values, trees, radius, 0))
        assert met / count < 18
    parts, joined = ranges_for(10**10, 4)
    assert joined > 3 and len(bit_ranges(4, parts, joined)[0]) < 250


def test_near_fingerprints_meet_in_a_leaf_of_few():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 1 << 64, 20_000, np.uint64)
    near = values.copy()
    for _ in range(4):
        near ^= np.uint64(1) << rng.integers(0, 64, len(near), np.uint64)
    trees, radius, depth = search_trees(len(values))
    assert radius > 0 and depth > 1
    met, visits, compared = np.zeros(len(values), bool), 0, 0
    for (keys, index, home), (sought, asking, _) in zip(tree_visits(values, trees, radius, depth), tree_visits(near, trees, radius, depth), strict=True):
        leaf = np.empty(len(values), np.int64)
        leaf[index[home]] = keys[home]
        met[asking[leaf[asking] == sought]] = True
        sizes = dict(zip(*np.unique(leaf, return_counts=True), strict=True))
        visits += len(sought)
        compared += sum(sizes.get(key, 0) for key in sought)
    assert met.all()
    assert visits > 2 * len(trees) * len(values) and compared < len(values) ** 2


def test_stored_documents(spark, workdir):
    texts = ["One two three four five", "one TWO three four five", "", None, "something else"]
    spark.createDataFrame(list(enumerate(texts, 10)), "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    got = sorted(tuple(r) for r in simhash_groups(spark, workdir).collect())
    assert got == [(i, f"{slow_fingerprint(t):016x}", g) for i, t, g in zip(range(10, 15), texts, [10, 10, 12, 12, 14], strict=True)]


def test_documents_in_groups(spark):
    r = random.Random(5)
    rows = [(0, None), (7, ""), (3, " "), (None, "no id"), (None, "no id"), (9, "b a")]
    for i in range(10, 40):
        words = [r.choice("abcdefghij") * r.randint(1, 3) for _ in range(300)]
        for k in range(r.randint(1, 4)):
            rows.append((i + 100 * k, " ".join(words)))
            words[r.randint(0, 299)] = "x"
    rows += [rows[-1], rows[-2], (12, "same id, other text")]
    r.shuffle(rows)
    prints = [slow_fingerprint(t) for _, t in rows]
    close = [(a, b) for a in range(len(rows)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    group = slow_groups(close, range(len(rows)))
    least = {}
    for i, (d, _) in enumerate(rows):
        least.setdefault(group[i], set()).add(d)
    least = {g: min((d for d in ds if d is not None), default=None) for g, ds in least.items()}
    docs = spark.createDataFrame([(*x, "f", 1) for x in rows], SCHEMA).repartition(3)
    got = [(str(x.doc_id), x.fingerprint % (1 << 64), str(x.component_id)) for x in near_duplicates(docs).collect()]
    assert sorted(got) == sorted((str(d), p, str(least[group[i]])) for i, ((d, _), p) in enumerate(zip(rows, prints, strict=True)))
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(x.doc_id) for x in kept.collect()) == sorted(map(str, least.values()))


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == one_of_each(none).count() == 0
