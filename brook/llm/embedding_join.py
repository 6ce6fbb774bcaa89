"""Near-duplicate embeddings by quantised tile products.

Vectors of one label are dealt into tiles.  For a pair of tiles, all cosines are
first taken between vectors rounded to 8 bits.  How far rounding can move a
cosine is bounded by the length of what each vector lost; only pairs that may
reach the threshold within that bound are computed again in double precision.

Equal vectors are one vector with a count.  A tile pair returns, per vector, how
many others it is linked to, and just enough links to hold its classes together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.components import connected_components
from brook.llm.tables import read_text_table, stored

#: Vectors in a tile, on average, and rows of a tile that are multiplied at once.
TILE, ROWS = 4096, 512


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as the bytes of doubles; null where a cosine isn't defined."""
    for batch in batches:
        lists, found = batch.column("embedding"), []
        for i in range(len(batch)):
            values = lists[i].values
            x = values.to_numpy(zero_copy_only=False).astype(np.float64) if values is not None and not values.null_count else np.zeros(0)
            with np.errstate(over="ignore"):
                found.append((x + 0.0).tobytes() if len(x) and np.isfinite(x).all() and 0 < x @ x < np.inf else None)
        yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array(found, pa.binary())],
                              ["vec_id", "label", "vector"])


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(codes, scale, lost)``: unit vectors as 8-bit codes times a scale, and the
    length of the difference, rounded up."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1) + 1e-9


def close_pairs(x: np.ndarray, y: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs of ``x`` and ``y`` with a cosine of at least ``least``."""
    norm_x, norm_y = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    codes_x, scale_x, lost_x = quantised(x / norm_x[:, None])
    codes_y, scale_y, lost_y = quantised(y / norm_y[:, None])
    # products of 8-bit codes are whole numbers, exact in single precision up to 1040 of them
    parts = [(slice(at, at + 1024), codes_y[:, at:at + 1024].astype(np.float32).T) for at in range(0, x.shape[1], 1024)]
    for first in range(0, len(x), ROWS):
        rows = slice(first, first + ROWS)
        rough = sum((codes_x[rows, part].astype(np.float32) @ other).astype(np.float64) for part, other in parts)
        rough *= scale_x[rows, None] * scale_y
        # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'| with |y| = 1 and |x'| <= 1 + |x - x'|
        a, b = np.nonzero(rough + lost_x[rows, None] + (1 + lost_x[rows, None]) * lost_y >= least)
        for at in range(0, len(a), 1 << 16):
            i, j = a[at:at + (1 << 16)] + first, b[at:at + (1 << 16)]
            exact = np.einsum("ij,ij->i", x[i], y[j]) / (norm_x[i] * norm_y[j]) >= least
            yield i[exact], j[exact]


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one reachable over links ``a`` - ``b``."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        for side in (a, b):
            np.minimum.at(root, root[side], low)
            np.minimum.at(root, side, low)
        root = root[root]
        if (root == before).all():
            return root


def _tile_pair(least: float):
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        low, high = key[-2].as_py(), key[-1].as_py()
        vectors = np.frombuffer(b"".join(rows.column("vector").to_pylist()), np.float64).reshape(len(rows), -1)
        node, copies = rows.column("node").to_numpy(), rows.column("copies").to_numpy()
        tile = rows.column("tile").to_numpy()
        one, other = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        links, a, b = np.zeros(len(rows), np.int64), [], []
        for i, j in close_pairs(vectors[one], vectors[other], least) if len(one) and len(other) else ():
            i, j = one[i], other[j]
            if low == high:
                i, j = i[i < j], j[i < j]
            links += np.bincount(i, copies[j], len(rows)).astype(np.int64) + np.bincount(j, copies[i], len(rows)).astype(np.int64)
            a.append(i)
            b.append(j)
        if a:
            root = _spanning(len(rows), np.concatenate(a), np.concatenate(b))
            found = np.flatnonzero(links)
            return pa.table({"u": node[found], "v": node[root[found]], "links": links[found]})
        return pa.table({"u": pa.array([], pa.int64()), "v": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
    return run


def similar_embeddings(vectors: DataFrame, least: float = 0.98, tile: int = TILE) -> DataFrame:
    """Vectors with the same label whose cosine is ``least`` or more.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Per row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable, its own included) and
    ``kept``, whether it is that one.

    Rows link with nothing if the label or the vector is null, or if the vector is
    empty, zero, or has a component that is null or not finite; vectors of
    different lengths never link.  Repeated rows are linked.  An empty table gives
    an empty result.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
                  .mapInArrow(_usable, "vec_id long, label string, vector binary"), "vectors")
    distinct = (rows.where("label is not null and vector is not null").groupBy("label", "vector")
                .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                .withColumn("node", F.xxhash64("label", "vector")).withColumn("size", F.length("vector")))
    distinct = stored(distinct, "distinct-vectors")
    tiles = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    dealt = distinct.join(tiles, ["label", "size"]).withColumn("tile", F.pmod("node", "tiles").cast("int"))
    pairs = (dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("label", "size", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"),
                     "tile", "node", "copies", "vector"))
    found = stored(pairs.groupBy("label", "size", "low", "high").applyInArrow(_tile_pair(least), "u long, v long, links long"),
                   "vector-links")
    classes = (distinct.join(found.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
               .join(connected_components(found.select("u", "v")), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    first = classes.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    classes = (classes.join(first, "component")
               .select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.withColumn("node", F.when(F.expr("label is not null and vector is not null"), F.xxhash64("label", "vector")))
            .join(classes, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def similar_embeddings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the stored embeddings."""
    return similar_embeddings(read_text_table(spark, tables_dir, "embeddings"))
