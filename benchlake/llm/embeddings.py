"""Near-duplicate vectors at a cosine threshold, exactly, by cover trees.

A cover tree nests balls whose radii halve from level to level.  Two trees are
walked together: a pair of balls too far apart for any link is dropped, a pair
so close that everything in it links is counted whole, and the rest is split.
Most pairs are dropped by the distance of their centres along a few leading
directions, which is never more than the true one.
Vectors are dealt into blocks of neighbours of even size, and each block into
small balls.  A vector is only sent to blocks with a ball that may hold links of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.llm.graph import connected_components, spanning_links
from benchlake.llm.storage import read, stored

#: Vectors a block holds, on average, and the least and largest number of blocks.
BLOCK, LEAST, MOST = 4096, 16, 4096
#: Rows sampled to order the blocks by.
PIVOTS = 512
#: Reach of the balls whose centres decide which blocks a vector is sent to, and how many centres a task compares with as many.
NEAR, CENTERS = 0.2, 16_384
#: Balls of at most this size are compared vector by vector.
SMALL = 64
#: Pairs of vectors compared at a time.
PAIRS = 1 << 17
#: Directions in which centres are compared first.
LEADING = 16
#: Slack of all distance bounds, far above rounding errors; of squares in single precision, another.
SLACK, ROUGH = 1e-7, 1e-4


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between unit vectors, from their cosines."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def leading(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both in the LEADING directions along which they vary most, in single precision."""
    _, directions = np.linalg.eigh(a.T @ a + b.T @ b)
    return tuple((x @ directions[:, -LEADING:]).astype(np.float32) for x in (a, b))


def near_rows(a: np.ndarray, b: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows at most ``reach`` apart, and maybe a few others."""
    left = np.c_[-2 * a, np.ones(len(a), np.float32), np.einsum("ij,ij->i", a, a)]
    right = np.c_[b, np.einsum("ij,ij->i", b, b), np.ones(len(b), np.float32)]
    return np.nonzero(left @ right.T <= np.float32(reach * reach + ROUGH))


class Ball:
    """Vectors around a centre; its parts have half the reach."""

    def __init__(self, rows: np.ndarray, members: np.ndarray, center: int, reach: float):
        self.members, self.center, self.reach = members, center, reach
        self.radius = float(distances(rows[[center]], rows[members]).max()) if len(members) > 1 else 0.0
        self.parts: list[Ball] = []

    def split(self, rows: np.ndarray) -> list[Ball]:
        """Balls of half the reach that hold the same vectors; the centre stays one."""
        reach, short = self.reach, rows.astype(np.float32) if len(self.members) == len(rows) else rows
        while not self.parts:
            reach /= 2
            left = np.r_[self.center, self.members[self.members != self.center]]
            while len(left):
                head, rest = left[:2048], left[2048:]
                alike = short[head] @ short[head].T >= 1 - reach * reach / 2
                np.fill_diagonal(alike, True)
                first = alike.argmax(1)
                leads = first == np.arange(len(head))
                placed = leads[first]  # others lie near a vector that is no centre itself: next time
                order = np.argsort(first[placed], kind="stable")
                groups = np.split(head[placed][order], np.flatnonzero(np.diff(first[placed][order])) + 1)
                self.parts += [Ball(rows, g, c, reach) for g, c in zip(groups, head[leads], strict=True)]
                left = np.r_[head[~placed], rest]
            if len(self.parts) == 1 and self.radius > SLACK:
                self.parts = []
        return self.parts


def traverse(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between unit vectors of ``a`` and ``b`` with at least this cosine.

    Returns how many each row of a and of b has, and pairs (row of a, row of b)
    that connect all that is linked.
    """
    far = sqrt(2 - 2 * cosine)
    count_a, count_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    left, right = [], []

    def compare(xs: list[Ball], ys: list[Ball], i: np.ndarray, j: np.ndarray) -> None:
        """All vectors of ball i with all of ball j, for each given pair of balls."""
        (flat_x, start_x, size_x), (flat_y, start_y, size_y) = (
            (np.concatenate([p.members for p in s]), np.cumsum(n) - n, n) for s in (xs, ys) for n in [np.array([len(p.members) for p in s])])
        n = size_x[i] * size_y[j]
        for some in np.split(np.arange(len(i)), np.flatnonzero(np.diff(np.cumsum(n) // PAIRS)) + 1):
            pair = np.repeat(some, n[some])
            place = np.arange(len(pair)) - np.repeat(np.cumsum(n[some]) - n[some], n[some])
            p = flat_x[start_x[i[pair]] + place // size_y[j[pair]]]
            q = flat_y[start_y[j[pair]] + place % size_y[j[pair]]]
            linked = np.einsum("ij,ij->i", a[p], b[q]) >= cosine
            p, q = p[linked], q[linked]
            count_a[:] += np.bincount(p, minlength=len(a))
            count_b[:] += np.bincount(q, minlength=len(b))
            left.append(p)
            right.append(q)

    low_a, low_b = leading(a, b)
    stack = [(Ball(a, np.arange(len(a)), 0, 2.0), Ball(b, np.arange(len(b)), 0, 2.0))]
    while stack:
        x, y = stack.pop()
        # The wider ball is split, both if they are alike; small ones stay whole.
        wide_x = x.radius if len(x.members) > SMALL else -1.0
        wide_y = y.radius if len(y.members) > SMALL else -1.0
        xs = x.split(a) if wide_x >= max(0.0, wide_y / 2) else [x]
        ys = y.split(b) if wide_y >= max(0.0, wide_x / 2) else [y]
        centers_x, centers_y = (np.array([p.center for p in s]) for s in (xs, ys))
        radii_x, radii_y = (np.array([p.radius for p in s]) for s in (xs, ys))
        size_x, size_y = (np.array([len(p.members) for p in s]) for s in (xs, ys))
        # Single vectors have no radius, so they are told apart by a shorter reach.
        for own_x, own_y in product((size_x == 1, size_x > 1), (size_y == 1, size_y > 1)):
            some_x, some_y = np.flatnonzero(own_x), np.flatnonzero(own_y)
            if not len(some_x) or not len(some_y):
                continue
            i, j = near_rows(low_a[centers_x[some_x]], low_b[centers_y[some_y]], radii_x[some_x].max() + radii_y[some_y].max() + far)
            i, j = some_x[i], some_y[j]
            apart = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", a[centers_x[i]], b[centers_y[j]]), 0))
            reach = radii_x[i] + radii_y[j]
            open_ = apart <= reach + far + SLACK
            small = open_ & (size_x[i] <= SMALL) & (size_y[j] <= SMALL)
            if small.any():
                compare(xs, ys, i[small], j[small])
            for k in np.flatnonzero(open_ & ~small):
                p, q = xs[i[k]], ys[j[k]]
                if apart[k] + reach[k] <= far - SLACK:
                    count_a[p.members] += len(q.members)
                    count_b[q.members] += len(p.members)
                    left += [p.members, np.full(len(q.members), p.center)]
                    right += [np.full(len(p.members), q.center), q.members]
                elif max(p.radius, q.radius) <= SLACK:
                    compare([p], [q], np.zeros(1, np.int64), np.zeros(1, np.int64))
                else:
                    stack.append((p, q))
    return count_a, count_b, np.concatenate([*left, np.zeros(0, np.int64)]).astype(np.int64), \
        np.concatenate([*right, np.zeros(0, np.int64)]).astype(np.int64)


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(v, np.float64) for v in column.to_pylist()])


def prepared(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) to (row, vec_id, v): v holds the unit vector's doubles, or null if it has no direction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for e in batch["embedding"].to_pylist():
                v = np.array([np.nan if x is None else x for x in e or []], np.float64)
                top = np.abs(v).max(initial=0)
                v = v / top if 0 < top < np.inf else v * np.nan
                out.append((v / np.linalg.norm(v)).tobytes() if len(v) and np.isfinite(v).all() else None)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(out, pa.binary())], ["vec_id", "v"])

    slim = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return stored(slim.mapInArrow(run, "vec_id long, v binary").withColumn("row", F.monotonically_increasing_id()), "vectors")


def _blocks(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add ``block``: even shares of the rows, neighbours together."""
    total = rows.count()
    blocks = min(MOST, max(LEAST, ceil(total / BLOCK)))
    sample = rows.orderBy(F.xxhash64("v"), "row").limit(PIVOTS).select("v").toArrow()
    pivots = unit_vectors(sample["v"])
    order = [0]  # each pivot is followed by the closest one left
    rest = np.ones(len(pivots), bool)
    for _ in range(len(pivots) - 1):
        rest[order[-1]] = False
        order.append(int(np.where(rest, pivots @ pivots[order[-1]], -2).argmax()))
    pivots = pivots[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = (unit_vectors(batch["v"]) @ pivots.T).argmax(1) if len(batch) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32))], [*batch.schema.names, "pivot"])

    near = stored(rows.select("row", "v").mapInArrow(run, "row long, v binary, pivot int"), "pivots")
    sizes = {r.pivot: r.n for r in near.groupBy("pivot").agg(F.count(F.lit(1)).alias("n")).collect()}  # at most PIVOTS
    before, starts = 0, []
    for pivot in range(len(pivots)):
        starts.append((before, sizes.get(pivot, 0)))
        before += sizes.get(pivot, 0)
    start, size = (F.array(*[F.lit(s[i]) for s in starts])[F.col("pivot")] for i in (0, 1))
    place = start + size * (F.pmod(F.xxhash64("row"), F.lit(1 << 20)) / (1 << 20))
    return near.select("row", "v", F.least(F.floor(place * blocks / total), F.lit(blocks - 1)).cast("int").alias("block")), blocks


def meetings(placed: DataFrame, blocks: int, far: float) -> DataFrame:
    """(block, ball, other): the other blocks with a ball whose vectors may lie within ``far`` of this ball's.

    Only centres are compared, all with all: each pair of CENTERS of them is one task.
    """
    centers = placed.where("radius is not null")
    shares = max(1, ceil(centers.count() / CENTERS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = pa.array([np.frombuffer(x, np.float64).astype(np.float32).tobytes() for x in batch["v"].to_pylist()], pa.binary())
            share = batch["block"].to_numpy().astype(np.int64) * shares // blocks
            for with_ in range(shares):
                pair = np.minimum(share, with_) * shares + np.maximum(share, with_)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(share <= with_), batch["block"], batch["ball"], batch["radius"], v],
                                                 ["pair", "first", "block", "ball", "radius", "v"])

    def meet(key: tuple[pa.Scalar, ...], t: pa.Table) -> pa.Table:
        block, ball, radius = (t[c].to_numpy() for c in ("block", "ball", "radius"))
        v = np.stack([np.frombuffer(x, np.float32) for x in t["v"].to_pylist()])
        low, high = divmod(key[0].as_py(), shares)
        first = t["first"].to_numpy(zero_copy_only=False)
        left, right = np.flatnonzero(first), np.arange(len(t)) if low == high else np.flatnonzero(~first)
        found = [np.zeros((0, 2), np.int64)]
        for start in range(0, len(left) if len(right) else 0, 256):
            some = left[start:start + 256]
            i, j = near_rows(v[some], v[right], radius[some].max() + radius[right].max() + far + SLACK)
            i, j = some[i], right[j]
            apart = block[i] != block[j]
            i, j = i[apart], j[apart]
            found += [np.unique(np.c_[x, block[y]], axis=0) for x, y in ((i, j), (j, i)) if len(x)]
        at, other = np.unique(np.concatenate(found), axis=0).T
        return pa.table({"block": block[at], "ball": ball[at], "other": other.astype(np.int32)})

    return stored(centers.select("block", "ball", "radius", "v").mapInArrow(
        deal, "pair long, first boolean, block int, ball int, radius double, v binary").groupBy("pair").applyInArrow(
        meet, "block int, ball int, other int"), "meetings")


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors with at least this cosine, whatever else their rows say.

    Returns per input row vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id reachable, its own included) and kept
    (vec_id is component_id).  Vectors that are null, empty, zero or hold a null
    or non-finite component link with nothing.  Repeated rows link with each
    other.  All vectors with a direction must have one length.
    """
    rows = prepared(vectors)
    valid = rows.where("v is not null")
    if valid.isEmpty():
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    placed, blocks = _blocks(valid)

    def cover(key: tuple[pa.Scalar, ...], t: pa.Table) -> pa.Table:
        """Adds each vector's small ball in its block; the centre has the ball's radius."""
        v, ball, radius = unit_vectors(t["v"]), np.zeros(len(t), np.int32), np.full(len(t), np.nan)
        for i, part in enumerate(Ball(v, np.arange(len(v)), 0, 2 * NEAR).split(v)):
            ball[part.members], radius[part.center] = i, part.radius
        return t.append_column("ball", pa.array(ball)).append_column("radius", pa.array(radius, from_pandas=True))

    placed = stored(placed.groupBy("block").applyInArrow(cover, "row long, v binary, block int, ball int, radius double"), "blocks")
    own = placed.select((F.col("block") * F.lit(blocks + 1).cast("long")).alias("pair"), "row", F.lit(True).alias("first"), "v")
    other = placed.join(meetings(placed, blocks, sqrt(2 - 2 * cosine)), ["block", "ball"]).select(
        (F.least("block", "other") * F.lit(blocks).cast("long") + F.greatest("block", "other")).alias("pair"), "row",
        (F.col("block") < F.col("other")).alias("first"), "v")

    def link(key: tuple[pa.Scalar, ...], t: pa.Table) -> pa.Table:
        v, row, first = unit_vectors(t["v"]), t["row"].to_numpy(), t["first"].to_numpy(zero_copy_only=False)
        low, high = divmod(key[0].as_py(), blocks)
        if low == high:
            n, _, a, b = traverse(v, v, cosine)
            n, ids = n - 1, row
            a, b = row[a], row[b]
        elif first.all() or not first.any():
            n = ids = a = b = np.zeros(0, np.int64)
        else:
            n_a, n_b, a, b = traverse(v[first], v[~first], cosine)
            n, ids = np.r_[n_a, n_b], np.r_[row[first], row[~first]]
            a, b = row[first][a], row[~first][b]
        node, root = spanning_links(a, b)
        roots = dict(zip(node.tolist(), root.tolist(), strict=True))
        ids, n = ids[n > 0], n[n > 0]
        return pa.table({"row": ids, "n": n, "root": np.array([roots.get(r, r) for r in ids.tolist()], np.int64)})

    links = stored(own.union(other).groupBy("pair").applyInArrow(link, "row long, n long, root long"), "vector_links")
    counts = stored(links.groupBy("row").agg(F.sum("n").alias("n_links")), "link_counts")
    roots = connected_components(links.select(F.col("row").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "row")
    named = stored(rows.select("row", "vec_id").join(roots, "row", "left").join(counts, "row", "left")
                   .select("row", "vec_id", F.coalesce("root", "row").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "vector_roots")
    smallest = stored(named.groupBy("root").agg(F.min("vec_id").alias("component_id")), "vector_components")
    return named.join(smallest, "root").select(
        "vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def embedding_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Link all embeddings at a cosine of 0.95 or more."""
    return near_vectors(read(spark, data_dir, "embeddings"))
