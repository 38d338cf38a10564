"""Lattice hashing and neighbour search against brute force on made-up vectors."""

import numpy as np
import pytest

from gridloss.llm.embedding_dedup import LATTICES, cells, lattice_for, link_counts, near_duplicates, work
from gridloss.llm.lattice import nearest, shortest
from gridloss.llm.nearest_vectors import nearest_embeddings, search

SCHEMA = "vec_id long, embedding array<float>, label int, n_links int"


def test_nearest_lattice_point():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(500, 8)) * 3
    found, steps = nearest(points), shortest()
    assert len(np.unique(steps, axis=0)) == 240 and ((steps.astype(int) ** 2).sum(1) == 8).all()
    for p, c in zip(points, found.astype(int), strict=True):
        assert len({x % 2 for x in c}) == 1 and c.sum() % 4 == 0
        other = c + steps
        assert ((p - c / 2) ** 2).sum() <= ((p - other / 2) ** 2).sum(1).min() + 1e-12


def rows():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 24))
    near = np.concatenate([base[:40] + rng.normal(size=(40, 24)) * s for s in (0.05, 0.2, 0.4)])
    vectors = np.concatenate((base, near, base[:5], base[:5] * 7, np.repeat(base[:1], 60, 0))).astype("f4").tolist()
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0], [1e-30] * 24, [2e30] * 24]
    return [(i, v, 1, 2) for i, v in enumerate(vectors + odd)]


def cosines(data):
    out = np.full((len(data), len(data)), -2.0)
    good = [i for i, (_, v, *_) in enumerate(data) if v and None not in v and np.isfinite(v).all() and any(v)]
    for i in good:
        for j in good:
            if i != j and len(data[i][1]) == len(data[j][1]):
                a, b = (np.array(data[x][1], "f4").astype(float) for x in (i, j))
                out[i, j] = (a / np.linalg.norm(a)) @ (b / np.linalg.norm(b))
    return out


def test_groups(spark):
    data = rows()
    link = cosines(data) >= 0.9
    group = np.arange(len(data))
    for _ in data:
        group = np.minimum(group, np.where(link, group[None], len(data)).min(1))
    got = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(data, SCHEMA).repartition(3)).collect()}
    assert [got[i].n_links for i in range(len(data))] == link.sum(1).tolist()
    assert [got[i].component_id for i in range(len(data))] == group.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


@pytest.mark.parametrize("list_rows, doubt, least", [(20_000, 2.1, 0.95), (40, 2.1, 0.95), (20_000, np.inf, 1), (40, np.inf, 1)])
def test_neighbours(spark, list_rows, doubt, least):
    data = rows()
    table = spark.createDataFrame(data, SCHEMA).repartition(3)
    score = cosines(data)
    got = {}
    for r in search(table, table.where("vec_id % 3 = 0 or vec_id > 330"), probed=1.0, list_rows=list_rows, doubt=doubt).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    right = total = 0
    for i in [i for i in range(len(data)) if (i % 3 == 0 or i > 330) and score[i].max() > -2]:
        best = [j for j in np.lexsort((np.arange(len(data)), -score[i].round(12))).tolist() if score[i, j] > -2][:5]
        assert sorted(got[i]) == list(range(1, len(best) + 1))
        assert all(abs(s - score[i, j]) < 1e-12 for j, s in got[i].values())
        lowest = score[i, best[-1]] - 1e-12  # copies tie, whichever of them are named
        right += sum(s >= lowest for _, s in got[i].values())
        total += len(best)
    assert right >= least * total and len(got) > 100
    assert search(table.limit(0), table).count() == near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("sample_rows", [20_000, 1])
def test_repeated_rows_count_once(spark, sample_rows):
    data = [(i, v, 1, 2) for i, v in enumerate(np.random.default_rng(8).normal(size=(90, 24)).astype("f4").tolist())]
    table = spark.createDataFrame([*data[:9] * 9, *data * 2], SCHEMA).coalesce(1)
    score, got = cosines(data), {}
    for r in search(table, table.where("vec_id < 30"), probed=1.0, sample_rows=sample_rows).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    assert sorted(got) == list(range(30))
    assert all(sorted(rank for rank, _ in x) == [1, 2, 3, 4, 5] and len({j for _, j in x}) == 5 for x in got.values())
    assert sum(len({j for _, j in x} & set(np.argsort(-score[i])[:5].tolist())) for i, x in got.items()) >= 0.95 * 150


def met_pairs(size, cosine, scale, tables, count=1500):
    """Share of made-up pairs at this cosine that meet in some cell."""
    rng = np.random.default_rng(size)
    a, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, count, size)))
    other -= (a * other).sum(1, keepdims=True) * a
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    b, met = cosine * a + np.sqrt(1 - cosine**2) * other, np.zeros(count, bool)
    for table in range(tables):
        x, y = (cells(v, table, scale, 8) for v in (a, b))
        met |= (x == y[:, :1]).any(1) | (y == x[:, :1]).any(1)
    return met.mean()


@pytest.mark.parametrize("size", [16, 64, 768])
def test_close_vectors_meet_in_some_cell(size):
    for cosine, least in ((0.9, 0.985), (0.95, 0.999)):
        assert met_pairs(size, cosine, 3.2, 6, 4000) >= least


@pytest.mark.parametrize("scale, tables, chance", LATTICES)
def test_finer_cells_find_as_much_and_mix_less(scale, tables, chance):
    assert met_pairs(64, 0.9, scale, tables) >= 0.985
    keys = cells(np.random.default_rng(1).normal(size=(6000, 64)) / 8, 0, scale, 8)  # about length 1
    home, count = np.unique(keys[:, 0], return_counts=True)
    place = np.minimum(np.searchsorted(home, keys), len(home) - 1)
    meetings = np.where(home[place] == keys, count[place], 0).sum() - len(keys)
    assert meetings <= 1.5 * chance * len(keys) ** 2


def test_work_for_a_vector_hardly_grows_with_the_table():
    lattices = {rows: next(x for x in LATTICES if x[:2] == lattice_for(rows)) for rows in (5_000, 80_000, 10**7, 10**9)}
    cost = [work(rows, lattice) for rows, lattice in lattices.items()]
    assert cost[1] < 2 * cost[0] and cost[-1] < 12 * cost[0]
    assert lattices[80_000][0] < lattices[10**7][0] < lattices[10**9][0]


@pytest.mark.parametrize("lattice, cell_rows", [((3.2, 6), 10_000), ((3.2, 6), 7), ((4.0, 14), 10_000)])
def test_each_link_counts_once(spark, lattice, cell_rows):
    data = rows()[:270]
    table = spark.createDataFrame([(i, v, 1 + i % 3) for i, v, *_ in data], "node long, embedding array<float>, copies long")
    link = cosines(data) >= 0.9
    expected = link @ (1 + np.arange(270) % 3)
    found = np.zeros(270, int)
    for r in link_counts(table, 0.9, lattice, cell_rows=cell_rows).collect():
        found[r.node] += r.links
    assert (found <= expected).all() and found.sum() >= 0.98 * expected.sum() > 100


def test_a_dense_group_gives_few_rows(spark):
    """The links of 1,500 different near copies are counted, not listed."""
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=32) + rng.normal(size=(1500, 32)) * 0.1
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())], "node long, embedding array<double>, copies long")
    got = link_counts(table, 0.9).collect()
    assert sum(r.links for r in got) == 1500 * 1499 and len(got) < 1500 * 6 * 9


def test_neighbours_found_by_default(spark, workdir):
    rng = np.random.default_rng(4)
    data = np.repeat(rng.normal(size=(60, 32)), 50, 0) + rng.normal(size=(3000, 32))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    spark.createDataFrame(list(enumerate(data.tolist())), "vec_id long, embedding array<double>").write.parquet(f"{workdir}/embeddings.parquet")
    got = {}
    for r in nearest_embeddings(spark, workdir).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert sorted(got) == list(range(0, 3000, 50)) and all(len(v) == 5 for v in got.values())
    best = {i: set(np.argsort(-np.where(np.arange(3000) == i, -2, data @ data[i]))[:5].tolist()) for i in got}
    assert sum(len(got[i] & best[i]) for i in got) >= 0.9 * 5 * len(got)
