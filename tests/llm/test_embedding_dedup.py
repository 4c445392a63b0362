import numpy as np

from commerce_spark.llm.embedding_dedup import audited_search, build_layers, group_embeddings, search


def brute_force(rows, least):
    ok = [label is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v) for _, v, label in rows]
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if k else None for (_, v, _), k in zip(rows, ok)]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, (_, v, label) in enumerate(rows):
        for j in range(i):
            if ok[i] and ok[j] and label == rows[j][2] and len(v) == len(rows[j][1]) and unit[i] @ unit[j] >= least:
                links[i] += 1
                links[j] += 1
                group = [group[i] if g == group[j] else g for g in group]
    return sorted((r[0], n, min(rows[k][0] for k in range(len(rows)) if group[k] == g)) for r, n, g in zip(rows, links, group))


def test_equals_brute_force(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(40, 16))
    rows = [(i, (centres[r.integers(40)] + r.normal(size=16) * r.choice([0.02, 0.2, 0.5])).astype(np.float32).tolist(), int(i % 2)) for i in range(700)]
    rows += [(1000 + i, rows[5][1], 1) for i in range(60)] + [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, rows[5][1], None),
             (2003, [float("nan")] * 16, 1), (2004, [None] * 16, 1), (2005, [], 1), (2006, rows[5][1][:8], 1), (2006, rows[5][1][:8], 1)]
    frame = spark.createDataFrame([(*x, 0) for x in rows], "vec_id long, embedding array<float>, label int, id int")
    for shard in (100, 4096):
        got = group_embeddings(frame, 0.93, shard).collect()
        found, truth = sorted((x.vec_id, x.n_links, x.component_id) for x in got), brute_force(rows, 0.93)
        assert all(a[0] == b[0] and a[1] <= b[1] for a, b in zip(found, truth, strict=True))
        assert sum(x[1] for x in found) >= 0.99 * sum(x[1] for x in truth)
        assert sum(a != b for a, b in zip(found, truth)) <= 0.01 * len(rows)
        assert all(x.kept == (x.vec_id == x.component_id) for x in got)
    assert group_embeddings(frame.limit(0)).count() == 0


def test_groups_larger_than_neighbour_lists():
    # Each vector's nearest ones are all in its own group, so groups without a vector in an upper layer have no link from outside.
    r = np.random.default_rng(6)
    vectors = (r.normal(size=(100, 1, 32)) + 0.05 * r.normal(size=(100, 20, 32))).reshape(-1, 32)
    vectors = r.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    truth = vectors @ vectors.T >= 0.93
    assert (search(build_layers(vectors), vectors, vectors, 64, 0.93) & truth).sum() >= 0.998 * truth.sum()
    assert (audited_search(vectors, vectors, 0.93, np.arange(len(vectors))) & truth).sum() >= 0.998 * truth.sum()


def test_audit_without_links():
    vectors = np.eye(300)
    queries = np.concatenate([-vectors, vectors[:1]])
    assert np.argwhere(audited_search(vectors, queries, 0.93)).tolist() == [[300, 0]]
