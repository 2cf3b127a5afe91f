"""Approximate nearest neighbours by cosine: a hierarchical small-world graph for each shard of the vectors.

Vectors are dealt into shards of bounded size. A shard's nodes stand in random
order, and layer l of its graph holds the first 1/16^l of them, so every layer is a
flat array of neighbour positions. Queries walk every shard's graph
from the top layer down, and the best of all shards are kept. Equal vectors are one
node that remembers as many ids as can appear in an answer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored

SHARD = 8192
LINKS = 32  # of a node in a layer
BUILD_WIDTH, SEARCH_WIDTH = 64, 160
_THINNER = 16
_BATCH = 256
ASKED_AT_ONCE = 65536  # queries that meet a graph in one task, some 20 MB; more are dealt into parts
_SCORED = 32  # queries whose candidates are scored at once
_STEP = 4  # nodes of each walk that are looked around at once


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes that a best-first walk of one layer finds for each query, nearest first; -1 where there are fewer.

    ``start`` has one or more nodes for each query.
    """
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for -1
    seen[:, -1] = True
    ids = np.full((len(queries), width), -1)
    near = np.full((len(queries), width), -np.inf, np.float32)
    done = np.ones((len(queries), width), bool)
    fresh = start
    while len(rows):
        fresh = np.sort(fresh, axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
        fresh = np.where(np.take_along_axis(seen[rows], fresh, axis=1), -1, fresh)
        seen[rows[:, None], fresh] = True
        nearness = np.einsum("qnd,qd->qn", vectors[fresh], queries[rows])
        nearness[fresh < 0] = -np.inf
        all_ids, all_near = np.hstack([ids[rows], fresh]), np.hstack([near[rows], nearness])
        all_done = np.hstack([done[rows], fresh < 0])
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
        ids[rows], near[rows] = np.take_along_axis(all_ids, best, axis=1), np.take_along_axis(all_near, best, axis=1)
        done[rows] = np.take_along_axis(all_done, best, axis=1)
        rows = rows[~done[rows].all(axis=1)]
        nearest_open = np.argsort(done[rows], axis=1, kind="stable")[:, :_STEP]
        chosen = np.where(np.take_along_axis(done[rows], nearest_open, axis=1), -1, np.take_along_axis(ids[rows], nearest_open, axis=1))
        done[rows[:, None], nearest_open] = True
        fresh = np.where(chosen[:, :, None] < 0, -1, links[chosen]).reshape(len(rows), chosen.shape[1] * links.shape[1])
    return ids, near


def _varied(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Of each row's nodes, nearest first, up to ``most`` that are nearer to the row's own vector than to a node already taken."""
    between = np.einsum("bid,bjd->bij", vectors[ids], vectors[ids])
    taken = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        closest = np.where(taken, between[:, k], -np.inf).max(axis=1)
        taken[:, k] = (ids[:, k] >= 0) & (near[:, k] > closest) & (taken.sum(axis=1) < most)
    order = np.argsort(~taken, axis=1, kind="stable")[:, :most]
    return np.where(np.take_along_axis(taken, order, axis=1), np.take_along_axis(ids, order, axis=1), -1)


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
    """Add the new nodes to their neighbours' links; a full neighbour keeps its nearest."""
    source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    hubs, first, counts = np.unique(target, return_index=True, return_counts=True)
    more = np.full((len(hubs), counts.max(initial=0)), -1)
    more[np.repeat(np.arange(len(hubs)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
    options = np.hstack([links[hubs], more])
    near = np.einsum("hnd,hd->hn", vectors[options], vectors[hubs])
    near[options < 0] = -np.inf
    best = np.argsort(-near, axis=1, kind="stable")[:, : links.shape[1]]
    links[hubs] = np.take_along_axis(options, best, axis=1)


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays of all layers, the whole one first, for unit vectors in random order."""
    sizes = [len(vectors)]
    while sizes[-1] > 2 * _THINNER:
        sizes.append(sizes[-1] // _THINNER)
    layers = [np.full((n, LINKS), -1) for n in sizes]
    done = 1
    while done < len(vectors):
        new = np.arange(done, min(len(vectors), done + min(done, _BATCH)))
        start = np.zeros((len(new), 1), int)
        for links in reversed(layers):
            here = min(done, len(links))
            width = BUILD_WIDTH if new[0] < len(links) else 1
            ids, near = walk(vectors, links[:here], vectors[new], start, width)
            inside = new < len(links)
            if inside.any():
                chosen = _varied(vectors, ids[inside], near[inside], LINKS // 2)
                links[new[inside], : LINKS // 2] = chosen
                _link_back(vectors, links, new[inside], chosen)
            start = ids[:, :1]
        done = new[-1] + 1
    return layers


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
    """Positions of up to ``width`` near vectors for each unit query, nearest first, -1 where there are fewer."""
    found = []
    for block in np.array_split(queries, -(-len(queries) // _BATCH)):
        ids = np.zeros((len(block), 1), int)
        for links in reversed(layers[1:]):
            ids, _ = walk(vectors, links, block, ids, 1)
        found.append(walk(vectors, layers[0], block, ids, width)[0])
    return np.concatenate(found)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosines(queries: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Cosine of each query with each of the vectors found for it, in double precision."""
    a, b = queries.astype(np.float64), found.astype(np.float64)
    return np.einsum("qd,qnd->qn", a, b) / (np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=2))


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows with a vector that is neither zero nor holds a null or non-finite number."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def build_index(vectors: DataFrame, answers: int) -> DataFrame:
    """The graphs of all shards of ``vectors`` (vec_id, embedding), for answers of up to ``answers`` neighbours.

    One row (shard, size, ids, embeddings, layers) per shard, with the arrays as bytes.
    Only vectors of one ``size`` share a shard.
    """
    rows = usable(vectors)
    shards = rows.count() // SHARD + 1
    same = Window.partitionBy("embedding").orderBy("vec_id")
    # The query itself may be among the equal vectors, so one more id is kept.
    few = rows.withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= answers + 1)
    nodes = few.groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    dealt = nodes.withColumns({"shard": F.pmod(F.xxhash64("embedding"), F.lit(shards)), "size": F.size("embedding")})

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sample(frac=1, random_state=0)
        original = np.stack(shard["embedding"]).astype(np.float32)
        ids = np.full((len(shard), answers + 1), -1, np.int64)
        for row, own in enumerate(shard["ids"]):
            ids[row, : len(own)] = own
        counts = np.array([len(own) for own in shard["ids"]], np.int64)
        layers = [layer.astype(np.int32).tobytes() for layer in build_graph(_unit(original))]
        return pd.DataFrame(
            {"shard": shard["shard"].iloc[:1], "size": shard["size"].iloc[:1], "ids": [ids.tobytes()], "counts": [counts.tobytes()], "embeddings": [original.tobytes()], "layers": [layers]}
        )

    dealt = dealt.repartition(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard", "size")
    schema = "shard long, size int, ids binary, counts binary, embeddings binary, layers array<binary>"
    return stored(dealt.groupBy("shard", "size").applyInPandas(build, schema), "graphs")


def nearest(index: DataFrame, queries: DataFrame, answers: int) -> DataFrame:
    """The ``answers`` nearest vectors found for each of ``queries`` (vec_id, embedding): (query_id, rank, vec_id, score).

    ``score`` is the cosine in double precision; equal scores go by vec_id. A query is
    never its own neighbour. Queries without a usable vector have no rows, and repeated
    rows, of the index or the queries, change nothing.
    """
    spark = index.sparkSession
    asked = usable(queries).distinct().withColumn("size", F.size("embedding"))
    parts = asked.count() // ASKED_AT_ONCE + 1
    shards = index.agg(F.max("shard")).first()[0]
    if shards is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sent = asked.withColumns({"part": F.pmod(F.xxhash64("vec_id"), F.lit(parts)), "shard": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards)))})
    graphs = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(graph: pa.Table, queries: pa.Table) -> pa.Table:
        best = [schema.empty_table()]
        if graph.num_rows and queries.num_rows:
            size, ids, counts, embeddings, layers = (graph[name][0].as_py() for name in ("size", "ids", "counts", "embeddings", "layers"))
            original = np.frombuffer(embeddings, np.float32).reshape(-1, size)
            known = np.frombuffer(ids, np.int64).reshape(len(original), -1)
            held = np.arange(known.shape[1]) < np.frombuffer(counts, np.int64)[:, None]
            links = [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in layers]
            asking = queries["vec_id"].to_numpy()
            wanted = queries["embedding"].combine_chunks().flatten().to_numpy().reshape(len(asking), -1)
            found = search_graph(_unit(original), links, _unit(wanted))
            for first in range(0, len(asking), _SCORED):
                own, near = asking[first : first + _SCORED], found[first : first + _SCORED]
                score = _cosines(wanted[first : first + _SCORED], original[near])
                good = (near >= 0)[:, :, None] & held[near] & (known[near] != own[:, None, None])
                which, node, copy = np.nonzero(good)
                vec_ids, scores = known[near[which, node], copy], score[which, node]
                order = np.lexsort((vec_ids, -scores, which))
                place = np.arange(len(order)) - np.searchsorted(which, which)  # ``which`` ascends, before and after
                kept = order[place < answers]
                best.append(pa.table([own[which[kept]], vec_ids[kept], scores[kept]], schema=schema))
        return pa.concat_tables(best).combine_chunks()

    # Graphs and queries meet by shard in a shuffle: each graph moves once for a part, and neither side is ever sent whole to every task.
    tasks, keys = int(spark.conf.get("spark.sql.shuffle.partitions")), ("shard", "size", "part")
    met = graphs.repartition(tasks, *keys).groupBy(*keys).cogroup(sent.repartition(tasks, *keys).groupBy(*keys))
    found = met.applyInArrow(search, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= answers).select("query_id", "rank", "vec_id", "score")
