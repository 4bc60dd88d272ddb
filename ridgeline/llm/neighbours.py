"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times) turns a unit
vector; it falls to the signed axis it then lies nearest to. Two rotations together name its
bucket: all axes of the first and, of the second, more axes the more vectors there are. Several
such pairs give several tables. A query looks into the buckets it nearly fell into in every
table, and what it finds there is ranked by the exact inner product.

Equal vectors are hashed once. The vectors of one axis of the first rotation are stored together,
in blocks of bounded size, so no task holds more than one block and the queries that look into
it. The first tables tell how near a neighbour must be; the others report nothing farther away.
Queries that found too few are compared with all vectors, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.texts import settled
from ridgeline.sources.tables import table_path


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply sign flips and a Hadamard transform once for each row of ``signs``."""
    out = np.zeros((len(vectors), signs.shape[1]))
    out[:, : vectors.shape[1]] = vectors
    for flips in signs:
        out *= flips
        width = 1
        while width < out.shape[1]:
            pairs = out.reshape(len(out), -1, 2, width)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            out = out.reshape(len(vectors), -1)
            width *= 2
        out /= np.sqrt(out.shape[1])
    return out


def _losses(vectors: np.ndarray, signs: np.ndarray, axes: int) -> np.ndarray:
    """How far each turned vector is from falling to each signed axis, of the first ``axes``."""
    turned = rotate(vectors, signs)[:, :axes]
    both = np.concatenate([turned, -turned], axis=1)
    return (both.max(axis=1)[:, None] - both) ** 2


def _stored(signs: np.ndarray, tables: range, minor: int) -> Callable:
    """Each (key, vector) with its bucket in every table: the first axis, and the second (``part``)."""
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _unit(_matrix(batch["vector"]))
            for table in tables:
                major, second = signs[table]
                yield batch[["key", "vector"]].assign(
                    bucket=table * 2 * signs.shape[3] + _losses(vectors, major, signs.shape[3]).argmin(axis=1),
                    part=_losses(vectors, second, minor).argmin(axis=1),
                )
    return emit


def _probing(signs: np.ndarray, tables: range, minor: int, probes: int) -> Callable:
    """Each query with the ``probes`` buckets of every table that it fell into or nearly did.

    One row for each first axis; ``parts`` flags the second axes to look at there.
    """
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.iloc[start : start + 256]
                vectors = _unit(_matrix(rows["vector"]))
                for table in tables:
                    major, second = signs[table]
                    loss = _losses(vectors, major, signs.shape[3])[:, :, None] + _losses(vectors, second, minor)[:, None]
                    flat = loss.reshape(len(rows), -1)
                    near = np.argpartition(flat, min(probes, flat.shape[1]) - 1, axis=1)[:, :probes]
                    flags = np.zeros(flat.shape, dtype=bool)
                    np.put_along_axis(flags, near, True, axis=1)
                    flags = flags.reshape(loss.shape)
                    query, axis = np.nonzero(flags.any(axis=2))
                    yield rows[["key", "vector", "least"]].iloc[query].assign(
                        bucket=table * 2 * signs.shape[3] + axis, parts=[f.tobytes() for f in flags[query, axis]]
                    )
    return emit


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype="<f8").reshape(len(column), -1)


def _best_in_block(limit: int) -> Callable:
    """Exact inner products of the queries and vectors that met in one block.

    For each query the ``limit`` best of the parts it asks for, with all that tie with the last,
    and none below its ``least``.
    """
    def rank(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query_key": [], "key": [], "score": []})
        q, v = _matrix(queries["vector"]), _matrix(vectors["vector"])
        asks = np.frombuffer(b"".join(queries["parts"]), dtype=bool).reshape(len(q), -1)
        order = np.argsort(vectors["part"].to_numpy(), kind="stable")
        v, keys, parts = v[order], vectors["key"].to_numpy()[order], vectors["part"].to_numpy()[order]
        starts = np.flatnonzero(np.diff(parts, prepend=-1))
        found, n = [], min(limit, len(v))
        for at in range(0, len(q), 1024):
            part, near = q[at : at + 1024], np.full((min(1024, len(q) - at), len(v)), -np.inf)
            for start, stop in zip(starts, [*starts[1:], len(v)]):
                asking = np.flatnonzero(asks[at : at + 1024, parts[start]])
                if len(asking):
                    near[asking, start:stop] = part[asking] @ v[start:stop].T
            # The products differ in their last digits from the scores below.
            slack = 1e-9 * (1 + np.abs(near, where=near > -np.inf, out=np.zeros_like(near)).max(axis=1))
            last = np.partition(near, len(v) - n, axis=1)[:, len(v) - n]
            least = np.maximum(last, queries["least"].to_numpy()[at : at + 1024]) - slack
            query, held = np.nonzero((near >= least[:, None]) & (near > -np.inf))
            # One order of summation everywhere, so that a pair has one score in all blocks.
            found.append(pd.DataFrame({
                "query_key": queries["key"].to_numpy()[at + query], "key": keys[held],
                "score": (part[query] * v[held]).sum(axis=1),
            }))
        return pd.concat(found)
    return rank


def _meet(looking: DataFrame, stored: DataFrame, limit: int) -> DataFrame:
    return looking.groupBy("bucket", "block").cogroup(stored.groupBy("bucket", "block")).applyInPandas(
        _best_in_block(limit), "query_key binary, key binary, score double"
    )


def nearest(
    vectors: DataFrame,
    is_query: str,
    k: int = 20,
    tables: int = 16,
    probes: int = 64,
    block_rows: int = 4096,
    seed: int = 11,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` selects.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored unless the
    condition names them. Rows whose vector is NULL, zero or has NULL or non-finite
    components take no part, nor do those of another length than most. A row is not its own
    neighbour, but its copies are. Ties go to the smaller id. A query gets fewer than ``k``
    only if there are no more rows. Hashing compares directions; for vectors of equal length,
    nearest direction and largest product are the same. More ``tables`` or ``probes`` find more
    of the true neighbours.

    Returns query_id, rank (from 1), vec_id and score.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.where(
        F.col("embedding").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)
    ).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
             F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = common["n"] if common else 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["vector"] = [np.asarray(e, dtype="<f8").tobytes() for e in batch["embedding"]]
            yield batch[["vec_id", "asks", "vector"]]

    packed = settled(
        rows.where(F.size("embedding") == size)
        .mapInPandas(pack, "vec_id long, asks boolean, vector binary")
        .withColumn("key", F.unhex(F.md5("vector")))
    )
    # A common vector keeps its k + 1 smallest ids: no query can list more of its copies.
    by_id = Window.partitionBy("key").orderBy("vec_id")
    distinct = settled(
        packed.withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k + 1)
        .groupBy("key").agg(F.first("vector").alias("vector"), F.collect_list("vec_id").alias("ids"))
    )
    asked = packed.where("asks").dropDuplicates(["key"]).select("key", "vector")
    no_limit = F.lit(float("-inf")).alias("least")

    dims = 1 << max(1, (size - 1).bit_length())
    n_distinct = distinct.count()
    # Second axes grow a little slower than the root of the table, which keeps the recall.
    minor = 1 << min(dims.bit_length() - 1, max(0, round(0.43 * math.log2(n_distinct + 1) - 1.7)))
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(tables, 2, 3, dims))
    hashed = distinct.select("key", "vector").mapInPandas(
        _stored(signs, range(tables), minor), "key binary, vector binary, bucket long, part int"
    )
    # One count for each table and first axis: tables x 2 x dims numbers, whatever the input.
    blocks = {
        r["bucket"]: -(-r["count"] // block_rows) for r in hashed.groupBy("bucket").count().collect()
    }
    of_bucket = F.create_map(*[F.lit(x) for item in blocks.items() for x in item]) if blocks else (
        F.lit(None).cast("map<bigint,bigint>")
    )
    cut = F.coalesce(F.element_at(of_bucket, F.col("bucket")), F.lit(0)).cast("int")

    def search(queries: DataFrame, of: range) -> DataFrame:
        looking = queries.mapInPandas(
            _probing(signs, of, minor, probes), "key binary, vector binary, least double, bucket long, parts binary"
        ).where(cut > 0).withColumn("block", F.explode(F.sequence(F.lit(0), cut - 1)))
        stored = distinct.select("key", "vector").mapInPandas(
            _stored(signs, of, minor), "key binary, vector binary, bucket long, part int"
        )
        return _meet(looking, stored.withColumn("block", F.pmod(F.hash("key"), cut)), k + 1)

    def best(found: DataFrame) -> DataFrame:
        """The k + 1 best rows of each query, copies included."""
        order = Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id")
        return (
            found.dropDuplicates(["query_key", "key"])
            .join(distinct.select("key", F.explode("ids").alias("vec_id")), "key")
            .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
        )

    few = range(min(2, tables))
    first = settled(best(search(asked.select("*", no_limit), few)))
    limits = first.where(F.col("nth") == k + 1).select(F.col("query_key").alias("key"), F.col("score").alias("known"))
    limited = asked.join(limits, "key", "left").select("key", "vector", F.coalesce("known", no_limit).alias("least"))
    later = search(limited, range(len(few), tables))
    found = settled(best(later.unionByName(first.select("query_key", "key", "score"))))
    full = found.where(F.col("nth") == k + 1).select(F.col("query_key").alias("key"))
    short = asked.join(full, "key", "left_anti")
    if not short.isEmpty():
        pieces = -(-n_distinct // block_rows)
        everywhere = short.select(
            # New columns: both sides come from the same table.
            F.col("key").alias("key"), F.col("vector").alias("vector"), no_limit, F.lit(-1).cast("long").alias("bucket"), F.lit(b"\x01").alias("parts"),
            F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("block"),
        )
        everything = distinct.select(
            "key", "vector", F.lit(-1).cast("long").alias("bucket"), F.lit(0).alias("part"),
            F.pmod(F.hash("key"), F.lit(pieces)).alias("block"),
        )
        rest = best(_meet(everywhere, everything, k + 1))
        found = found.join(full.withColumnRenamed("key", "query_key"), "query_key", "left_semi").unionByName(
            rest.select(*found.columns)
        )
    top = found.groupBy("query_key").agg(F.array_sort(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("top"))
    others = F.slice(F.filter("top", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        packed.where("asks").select(F.col("vec_id").alias("query_id"), F.col("key").alias("query_key"))
        .join(top, "query_key")
        .select("query_id", F.posexplode(others).alias("at", "x"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all others."""
    return nearest(spark.read.parquet(table_path(tables_dir, "embeddings")), "vec_id % 20 = 0")
