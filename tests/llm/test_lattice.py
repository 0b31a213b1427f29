"""Near vectors against all cosines."""

import numpy as np

from tidemark.llm.lattice import near_vectors, nearest_e8


def plain_links(rows):
    usable = {i: np.array(v, float) for i, v in rows if v and len(v) > 2 and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    ids = sorted(usable)
    units = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    component = np.arange(len(ids))
    for _ in ids:
        low = np.where(linked, component, len(ids)).min(1, initial=len(ids))
        if (new := np.minimum(component, low)).tolist() == component.tolist():
            break
        component = new
    out = {i: (0, i) for i, _ in rows}
    return out | {i: (int(n), ids[c]) for i, n, c in zip(ids, linked.sum(1), component)}


def test_lattice_points_are_nearest():
    x = np.random.default_rng(1).normal(size=(200, 8)) * 2
    near = nearest_e8(x)
    assert ((2 * near).astype(int) % 2 == (2 * near[:, :1]).astype(int) % 2).all() and (near.sum(1) % 2 == 0).all()
    assert (((x - near) ** 2).sum(1) <= 1 + 1e-9).all()  # no point is farther than 1 from the lattice


def test_groups_and_odd_vectors(spark):
    source = np.random.default_rng(2)
    rows = []
    for size in (1, 1, 2, 5, 40, 1500):
        base = source.normal(size=32)
        rows += [(len(rows) + k, [float(np.float32(x)) for x in base + source.normal(size=32) * 0.08]) for k in range(size)]
    rows += [(9000 + k, list(rows[3][1])) for k in range(30)]
    rows += [(10001, None), (10002, []), (10003, [0.0] * 32), (10004, [None] + [1.0] * 31),
             (10005, [float("nan")] * 32), (10006, [float("inf")] + [1.0] * 31), (10007, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(table).collect()}
    assert found == plain_links(rows)
    assert near_vectors(table.limit(0)).count() == 0


def test_stored_embeddings(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    expected = plain_links(rows)
    found = {r["vec_id"]: r["n_links"] for r in near_vectors(table).collect()}
    assert sum(found.values()) >= 0.9 * sum(n for n, _ in expected.values())
    assert all(found[i] <= n for i, (n, _) in expected.items())


def test_near_pairs_in_crowded_cells(spark):
    source = np.random.default_rng(3)
    # One topic: any two vectors have a cosine of about 0.9, and each has one near copy at about 0.97.
    topic = source.normal(size=128)
    ones = topic + source.normal(size=(1500, 128)) * 0.333
    twos = ones + source.normal(size=ones.shape) * 0.25
    rows = [(k, [float(np.float32(x)) for x in v]) for k, v in enumerate(np.concatenate([ones, twos]))]
    expected = plain_links(rows)
    assert len({c for _, c in expected.values()}) > 1000
    found = {r["vec_id"]: r["component_id"] for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    planted = [k for k in range(1500) if expected[k][1] == expected[k + 1500][1]]
    assert len(planted) > 1400
    assert sum(found[k] == found[k + 1500] for k in planted) >= 0.98 * len(planted)
    assert all(expected[i][1] == expected[c][1] for i, c in found.items())
