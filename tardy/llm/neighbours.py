"""Approximate nearest neighbours through a permutation index."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.llm.store import stored
from tardy.session import read_table

#: Vectors, drawn by hash, whose nearness orders describe all others.
PIVOTS = 512
#: Nearest pivots in whose inverted files a vector is posted.
POSTED = 64
#: Nearest pivots whose inverted files a query reads.
READ = 32
#: Share of the distinct vectors, those with the most similar orders, that is reranked; and how many at least, per neighbour sought.
RERANKED, LEAST = 0.2, 40
#: Indexed vectors, and queries, in one task.
BLOCK, QUERIES = 8192, 8192

FILES = "block long, size int, ids array<{kind}>, members binary, vectors binary, ends binary, posted binary, standing binary"


def usable(vector: str) -> Column:
    """Whether a vector has finite components only, and one that isn't zero."""
    infinite = F.lit(float("inf"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add a component that makes all vectors equally long: then the largest inner product is the smallest angle."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors * vectors).sum(axis=1), 0))])


def _orders(vectors: np.ndarray, pivots: np.ndarray, most: int) -> np.ndarray:
    """The numbers of every vector's ``most`` nearest pivots, nearest first."""
    far, most = -(vectors @ pivots.T), min(most, len(pivots))
    near = np.sort(np.argpartition(far, most - 1, axis=1)[:, :most], axis=1)
    return np.take_along_axis(near, np.argsort(np.take_along_axis(far, near, axis=1), axis=1, kind="stable"), axis=1)


@dataclass(frozen=True)
class PermutationIndex:
    """Inverted files of pivots, in blocks of vectors, stored in the shared folder.

    A block holds its distinct vectors and, for each, the ids that have it.
    ``posted`` lists, pivot by pivot, the vectors that have the pivot among
    their nearest; ``standing`` says how far up (``POSTED`` for the nearest).
    """

    files: DataFrame
    blocks: int
    pivots: np.ndarray
    longest: float


def build_index(vectors: DataFrame) -> PermutationIndex:
    """Index every usable row of ``vec_id, embedding``; see ``nearest`` for those that aren't."""
    sound = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    rows, longest = sound.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    longest = longest or 0.0
    drawn = sound.select("vector", F.xxhash64("vec_id").alias("draw")).orderBy("draw").limit(4 * PIVOTS).collect()
    length = int(pd.Series([len(x.vector) for x in drawn]).mode().max()) if drawn else 1
    distinct = dict.fromkeys(tuple(x.vector) for x in drawn if len(x.vector) == length)
    pivots = _lifted(np.array(list(distinct)[:PIVOTS], float).reshape(-1, length), longest)
    blocks = rows // BLOCK + 1

    def post(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        own, first, member = np.unique(np.stack(rows["vector"]), axis=0, return_index=True, return_inverse=True)
        by_id = np.argsort(first)  # distinct vectors in the order of their smallest ids
        own, member = own[by_id], np.argsort(by_id)[member.ravel()]
        orders = _orders(_lifted(own, longest), pivots, POSTED)
        files = np.argsort(orders.ravel(), kind="stable")
        return pd.DataFrame(
            {
                "block": [rows["block"].iloc[0]],
                "size": [len(own)],
                "ids": [rows["vec_id"].to_numpy()],
                "members": [member.astype(np.int32).tobytes()],
                "vectors": [own.tobytes()],
                "ends": [np.cumsum(np.bincount(orders.ravel(), minlength=len(pivots))).tobytes()],
                "posted": [(files // orders.shape[1]).astype(np.int32).tobytes()],
                "standing": [(POSTED - files % orders.shape[1]).astype(np.int16).tobytes()],
            }
        )

    dealt = sound.where(F.size("vector") == length).withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return PermutationIndex(stored(dealt.groupBy("block").applyInPandas(post, FILES.format(kind=kind))), blocks, pivots, longest)


def _search(block: pd.Series, asking: pd.DataFrame, pivots: np.ndarray, k: int) -> pd.DataFrame:
    """The k best of one block for each query."""
    ids, own = np.asarray(block["ids"]), np.frombuffer(block["vectors"]).reshape(block["size"], -1)
    member, ends = np.frombuffer(block["members"], np.int32), np.r_[0, np.frombuffer(block["ends"], np.int64)]
    posted, standing = np.frombuffer(block["posted"], np.int32), np.frombuffer(block["standing"], np.int16)
    holders = np.argsort(member, kind="stable")  # rows by vector, then id
    bounds = np.r_[0, np.cumsum(np.bincount(member, minlength=len(own)))]
    wanted = np.stack(asking["vector"])
    orders = _orders(np.column_stack([wanted, np.zeros(len(wanted))]), pivots, READ)
    most = max(LEAST * k, int(RERANKED * len(own)) + 1)
    levels = np.arange(POSTED, 0, -1, np.int16)
    askers, found, scores = [], [], []
    for query, vector, order in zip(asking["vec_id"], wanted, orders, strict=True):
        # the lower standing, over shared pivots: half of what the footrule distance falls short of its maximum
        starts, stops = ends[order], ends[order + 1]
        files = list(map(slice, starts.tolist(), stops.tolist()))
        shared = np.minimum(np.concatenate([standing[f] for f in files]), np.repeat(levels[: len(files)], stops - starts))
        alike = np.bincount(np.concatenate([posted[f] for f in files]), shared, len(own)).astype(np.int16)
        near = np.sort(np.argsort(-alike, kind="stable")[:most])
        exact = np.einsum("ij,j->i", own[near], vector)
        # every vector before another has a row before it, unless that is one of the query's own
        enough = k + np.count_nonzero(ids == query)
        best = np.argsort(-exact, kind="stable")[:enough]
        begin = bounds[near[best]]
        taken = np.minimum(bounds[near[best] + 1] - begin, enough)
        rows = ids[holders[np.repeat(begin - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())]]
        score, others = np.repeat(exact[best], taken), rows != query
        rows, score = rows[others], score[others]
        first = np.lexsort((rows, -score))[:k]
        askers += [query] * len(first)
        found.append(rows[first])
        scores.append(score[first])
    return pd.DataFrame({"query_id": askers, "vec_id": np.concatenate(found), "score": np.concatenate(scores)})


def search_index(index: PermutationIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` indexed rows with the largest inner product to each row of ``queries`` (``vec_id, embedding``)."""
    length = index.pivots.shape[1] - 1
    sound = queries.where(usable("embedding") & F.col("vec_id").isNotNull() & (F.size("embedding") == length))
    sound = sound.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    parts, pivots = sound.count() // QUERIES + 1, index.pivots

    def search(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if len(block) and len(asking):
            return _search(block.iloc[0], asking, pivots, k)
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    asking = sound.select("*", each(index.blocks).alias("block"), F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(parts)).alias("part"))
    files = index.files.select("*", each(parts).alias("part"))
    kind, own = queries.schema["vec_id"].dataType.simpleString(), index.files.schema["ids"].dataType.elementType.simpleString()
    found = files.groupBy("block", "part").cogroup(asking.groupBy("block", "part")).applyInPandas(search, f"query_id {kind}, vec_id {own}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product to each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` says which rows
    are queries. Each vector is represented by its order of the nearest of
    ``PIVOTS`` pivots and posted in the inverted files of the first ``POSTED``.
    A query reads the files of its own ``READ`` nearest pivots only. The
    footrule distance between orders, added up over these, picks the
    ``RERANKED`` share of all distinct vectors (and ``LEAST * k`` at least)
    whose inner products are then computed exactly, in double precision. Equal
    vectors of a block are posted and compared once, so that a frequent vector
    doesn't keep others from being reranked.

    Vectors and queries meet in blocks of bounded size, so neither side is
    broadcast. Returns ``query_id, rank, vec_id, score``, nearest first, ties to
    the smaller vec_id; never the query's own id. Vectors that are null, zero,
    of another length than most pivots', without an id, or hold a null or
    non-finite component take no part. Equal vectors and repeated ids are rows
    of their own.
    """
    return search_index(build_index(vectors), vectors.where(queries), k)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest `embeddings` of every twentieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
