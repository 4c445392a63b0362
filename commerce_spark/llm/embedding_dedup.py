"""Group near-duplicate embeddings with small-world graphs, one for each shard.

Equal vectors become one, weighted by their number. The vectors of a label are dealt into shards of
bounded size, and every shard's vectors search every shard's graph, each pair of shards in one task.
A graph has layers: few vectors on top, all at the bottom, each tied to its nearest in the layer.
Groups that no path from above leads to get one. Beams walk down from the top for all queries at once.
Each task audits itself against brute force on queries that have links, and widens its beams until it
finds what it should; if wide ones still miss links, it compares all vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_spark.llm.components import connected_components

COSINE = 0.93
SHARD_VECTORS = 4096
NEIGHBOURS, LAYER_SHARE, TOP_VECTORS = 16, 8, 64
#: Queries are audited in blocks, until so many links are known.
BEAM, AUDITED, AUDITED_LINKS, LEAST_RECALL = 32, 256, 256, 0.998


def _entrances(vectors: np.ndarray, near: np.ndarray, above: int) -> np.ndarray:
    """More neighbours for the first ``above`` vectors, so that paths from them lead to all others; the rest get themselves."""
    reached = np.zeros(len(near), bool)

    def walk(front: np.ndarray) -> None:
        while len(front):
            reached[front] = True
            front = np.unique(near[front])
            front = front[~reached[front]]

    walk(np.arange(above))
    added: dict[int, list[int]] = {}
    while not reached.all():
        new = int(reached.argmin())
        added.setdefault(int((vectors[:above] @ vectors[new]).argmax()), []).append(new)
        walk(np.array([new]))
    more = np.repeat(np.arange(len(near))[:, None], max(map(len, added.values()), default=0), axis=1)
    for one, others in added.items():
        more[one, :len(others)] = others
    return more


def build_layers(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """From top to bottom: the members of each layer, and the neighbours of each vector in it.
    Vectors must come in random order, as each layer is a prefix of the one below."""
    sizes = [len(vectors)]
    while sizes[-1] > TOP_VECTORS:
        sizes.append(max(TOP_VECTORS, sizes[-1] // LAYER_SHARE))
    layers = []
    for size in reversed(sizes):
        near = np.empty((size, min(NEIGHBOURS, size)), np.int64)
        for first in range(0, size, 1024):
            cosines = vectors[first:min(first + 1024, size)] @ vectors[:size].T
            near[first:first + 1024] = np.argpartition(-cosines, near.shape[1] - 1, axis=1)[:, :near.shape[1]]
        # The vectors that chose this one are its neighbours too, so that none is out of reach.
        chosen, chooser = near.ravel(), np.repeat(np.arange(size), near.shape[1])
        order = np.argsort(chosen, kind="stable")
        chosen, chooser = chosen[order], chooser[order]
        place = np.arange(len(chosen)) - np.searchsorted(chosen, chosen)
        back = np.repeat(np.arange(size)[:, None], NEIGHBOURS, axis=1)
        back[chosen[place < NEIGHBOURS], place[place < NEIGHBOURS]] = chooser[place < NEIGHBOURS]
        near = np.concatenate([near, back], axis=1)
        if layers:
            near = np.concatenate([near, _entrances(vectors[:size], near, len(layers[-1][0]))], axis=1)
        layers.append((np.arange(size), near))
    return layers


def search(layers: list, vectors: np.ndarray, queries: np.ndarray, width: int, least: float) -> np.ndarray:
    """For each query, the vectors met on the way whose cosine is at least ``least``, as a matrix of flags."""
    n, q = len(vectors), len(queries)
    rows = np.arange(q)[:, None]
    hits, seen = np.zeros((q, n), bool), np.zeros((q, n), bool)
    top = layers[0][0]
    score = queries @ vectors[top].T
    width = min(width, n)
    beam = np.full((q, width), -1)
    best = np.full((q, width), -np.inf)
    order = np.argsort(-score, axis=1)[:, :width]
    beam[:, :order.shape[1]], best[:, :order.shape[1]] = top[order], np.take_along_axis(score, order, 1)
    seen[rows, top[None]] = True
    hits[:, top] = score >= least
    for members, near in layers:
        done = np.zeros((q, n), bool)
        bottom = len(members) == n
        live = np.arange(q)
        while len(live):
            open_ = np.where((beam[live] >= 0) & ~done[live[:, None], beam[live]], best[live], -np.inf)
            place = open_.argmax(axis=1)
            at = np.where(np.isfinite(open_.max(axis=1)), beam[live, place], -1)
            if bottom:  # beyond the beam, every hit is followed too
                left = hits[live] & ~done[live]
                at = np.where((at < 0) & left.any(axis=1), left.argmax(axis=1), at)
            live, at = live[at >= 0], at[at >= 0]
            if not len(live):
                break
            done[live, at] = True
            new = near[at]
            score = np.einsum("qmd,qd->qm", vectors[new], queries[live])
            ordered = np.sort(new, axis=1)  # a neighbour listed twice counts once
            new_order = np.argsort(new, axis=1, kind="stable")
            twice = np.zeros(new.shape, bool)
            np.put_along_axis(twice, new_order[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
            score = np.where(seen[live[:, None], new] | twice, -np.inf, score)
            seen[live[:, None], new] = True
            found_q, found_m = np.nonzero(score >= least)
            hits[live[found_q], new[found_q, found_m]] = True
            both, values = np.concatenate([beam[live], new], axis=1), np.concatenate([best[live], score], axis=1)
            keep = np.argpartition(-values, width - 1, axis=1)[:, :width]
            beam[live], best[live] = np.take_along_axis(both, keep, 1), np.take_along_axis(values, keep, 1)
    return hits


def audited_search(vectors: np.ndarray, queries: np.ndarray, least: float, own: np.ndarray | None = None) -> np.ndarray:
    """For each query, flags of the vectors whose cosine is at least ``least``. ``own`` is the place of each
    query among the vectors, if they are the same; finding itself proves nothing."""
    def exact(some: np.ndarray) -> np.ndarray:
        return queries[some] @ vectors.T >= least

    order = np.random.default_rng(1).permutation(len(queries))
    truth, links = np.zeros((0, len(vectors)), bool), 0
    while links < AUDITED_LINKS and len(truth) < len(queries):
        some = order[len(truth):len(truth) + AUDITED]
        block = exact(some)
        links += int(block.sum()) - (0 if own is None else int(block[np.arange(len(some)), own[some]].sum()))
        truth = np.concatenate([truth, block])
    sample = order[:len(truth)]
    if own is not None:
        truth[np.arange(len(sample)), own[sample]] = False
    layers, width = build_layers(vectors), BEAM
    while (search(layers, vectors, queries[sample], width, least) & truth).sum() < LEAST_RECALL * links:
        if 8 * width >= len(vectors):  # wider beams take longer than comparing all
            return np.concatenate([exact(np.arange(first, min(first + 1024, len(queries)))) for first in range(0, len(queries), 1024)])
        width *= 2
    return search(layers, vectors, queries, width, least)


def _link_shards(least: float):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        """Partners of each vector (id, partners), and a forest that ties what is linked (id, other)."""
        rows = rows.sort_values("id")
        sides = []
        for side in (True, False):
            own = rows[rows["indexed"] == side]
            vectors = np.array(own["embedding"].tolist(), float).reshape(len(own), -1)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
            sides.append((own["id"].to_numpy(), own["copies"].to_numpy(), vectors))
        (ids, copies, vectors), (query_ids, query_copies, queries) = sides
        if not len(ids) or not len(query_ids):
            return pd.DataFrame({"id": [], "other": [], "partners": []}).astype("int64")
        order = np.random.default_rng(0).permutation(len(ids))
        ids, copies, vectors = ids[order], copies[order], vectors[order]
        same = rows["same"].iloc[0]
        q, v = np.nonzero(audited_search(vectors, queries, least, np.argsort(order) if same else None))
        q, v = q[query_ids[q] != ids[v]], v[query_ids[q] != ids[v]]
        if same:  # both directions count once
            place = np.argsort(order)
            pairs = np.unique(np.concatenate([q * len(ids) + order[v], order[v] * len(ids) + q]))
            q, v = pairs // len(ids), place[pairs % len(ids)]
        partners = pd.DataFrame({"id": query_ids[q], "partners": copies[v]})
        if not same:
            partners = pd.concat([partners, pd.DataFrame({"id": ids[v], "partners": query_copies[q]})])
        partners = partners.groupby("id", as_index=False).sum()
        partners["other"] = partners["id"]
        names = np.unique(np.concatenate([query_ids[q], ids[v]]))
        a, b = np.searchsorted(names, query_ids[q]), np.searchsorted(names, ids[v])
        least_of = np.arange(len(names))
        while True:
            low = np.minimum(least_of[a], least_of[b])
            new = least_of.copy()
            np.minimum.at(new, a, low)
            np.minimum.at(new, b, low)
            new = new[new]
            if (new == least_of).all():
                break
            least_of = new
        forest = pd.DataFrame({"id": names, "other": names[least_of], "partners": 0})
        return pd.concat([partners, forest[forest["id"] != forest["other"]]])[["id", "other", "partners"]].astype("int64")

    return link


def group_embeddings(embeddings: DataFrame, least: float = COSINE, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Per row of ``embeddings`` (vec_id, embedding, label): vec_id, n_links (other vectors of the label linked
    directly), component_id (smallest vec_id reachable) and kept (whether that is the row's own).

    Null or zero vectors, those with null or non-finite parts, and rows without a label link with
    nothing; so do vectors of different length. Repeated rows count as vectors of their own."""
    parts = F.col("embedding").cast("array<double>")
    usable = F.coalesce(F.col("label").isNotNull() & ~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
                        & F.exists(parts, lambda x: x != 0), F.lit(False))
    rows = embeddings.select("vec_id", "label", parts.alias("embedding"), usable.alias("usable"))
    vectors = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies")) \
        .withColumn("length", F.size("embedding")).checkpoint().withColumn("id", F.monotonically_increasing_id())
    shards = vectors.groupBy("label", "length").agg(F.ceil(F.count("*") / shard_vectors).cast("int").alias("shards"))
    dealt = vectors.join(shards, ["label", "length"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
    sides = F.concat(F.transform(F.sequence(F.lit(0), F.col("own")), lambda i: F.struct(i.alias("one"), F.col("own").alias("two"), F.lit(True).alias("indexed"))),
                     F.transform(F.sequence(F.col("own"), F.col("shards") - 1), lambda i: F.struct(F.col("own").alias("one"), i.alias("two"), F.lit(False).alias("indexed"))))
    tasks = dealt.select("label", "length", "id", "copies", "embedding", F.explode(sides).alias("task")) \
        .select("label", "length", "id", "copies", "embedding", "task.*", (F.col("task.one") == F.col("task.two")).alias("same"))
    found = tasks.groupBy("label", "length", "one", "two").applyInPandas(_link_shards(least), "id long, other long, partners long").checkpoint()

    groups = connected_components(found.where("id != other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("id").agg(F.sum("partners").alias("partners"))
    vectors = vectors.join(groups.withColumnRenamed("node", "id"), "id", "left").join(counts, "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    least_id = vectors.groupBy("component").agg(F.min("least").alias("component_id"))
    vectors = vectors.join(least_id, "component").select(
        "label", "embedding", "component_id", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = rows.where("usable").join(vectors, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
