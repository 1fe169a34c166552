"""Exact pairs of vectors above a cosine threshold, by dual traversal of cover trees.

On unit vectors a cosine is a distance.  Vectors are dealt into blocks around centres
taken from a sample; each block builds a cover tree of nested levels whose radii halve down
to half the linking distance, where all members of a node link with each other.
Two trees are descended together: a pair of nodes is dropped when their centres lie further apart
than both covering radii and the linking distance, and taken whole when even the
farthest members link.  Only what stays open at the last level is compared vector by vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.llm.common import components, written

ROWS = 6000
BLOCKS = 1024
#: Single precision is off by less than this in a distance; closer decisions are left to double precision.
SLACK = 0.004
LINK = "a long, b long, n long"


def units(vectors: np.ndarray) -> np.ndarray:
    """The rows at length 1 in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def has_direction(vector: np.ndarray | None) -> bool:
    """Whether a vector has components, all finite and not all zero."""
    return vector is not None and len(vector) > 0 and bool(np.isfinite(vector).all() and vector.any())


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between all rows of unit vectors a and b."""
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def nested_centres(points: np.ndarray, reach: float) -> np.ndarray:
    """[level, point]: the centre each point belongs to, radii halving from level to level.

    A node's members are split among themselves only, so levels are nested.  The last
    level has radius reach / 2.
    """
    radii = [reach / 2 * 2 ** k for k in range(math.ceil(math.log2(4 / reach)), -1, -1)]
    levels = [np.zeros(len(points), dtype=np.int64)]
    for radius in radii:
        finer = np.empty(len(points), dtype=np.int64)
        order = np.argsort(levels[-1], kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(levels[-1][order])) + 1):
            while len(members):
                near = distance(points[members[:1]], points[members])[0] <= radius
                near[0] = True
                finer[members[near]] = members[0]
                members = members[~near]
        levels.append(finer)
    return np.array(levels)


class CoverTree:
    """Nodes by level from nested centres; levels that hardly thin out the next are passed over."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, levels: np.ndarray):
        self.ids, self.points = ids, points
        kept = [levels[-1]]
        for level in levels[-2:0:-1]:
            if 2 * len(np.unique(level)) <= len(np.unique(kept[0])):
                kept.insert(0, level)
        self.centres, self.radii, self.children = [], [], []
        below = None
        for level in reversed(kept):
            centres, node = np.unique(level, return_inverse=True)
            far = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", points, points[level])))
            radii = np.zeros(len(centres))
            np.maximum.at(radii, node, far)
            inner = np.arange(len(points)) if below is None else below
            parent = node[inner]
            order = np.argsort(parent, kind="stable")
            self.children.insert(0, np.split(order, np.cumsum(np.bincount(parent, minlength=len(centres)))[:-1]))
            self.centres.insert(0, points[centres].astype(np.float32))
            self.radii.insert(0, radii)
            below = centres
        self.sizes = np.array([len(c) for c in self.children[-1]])
        self.heads = ids[below] if len(kept) == 1 else ids[np.unique(kept[-1])]


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) reduced to one per id towards the smallest id of its component."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    lowest = np.arange(len(ids))
    while True:
        least, now = np.minimum(lowest[a], lowest[b]), lowest.copy()
        np.minimum.at(now, a, least)
        np.minimum.at(now, b, least)
        now = now[now]
        if (now == lowest).all():
            moved = lowest != np.arange(len(ids))
            return ids[moved], ids[lowest[moved]]
        lowest = now


def traverse(one: CoverTree, two: CoverTree, cosine: float) -> pd.DataFrame:
    """Rows (a, b, n): a's direct links counted, and spanning links a - b of the components found (n = 0).

    With the same tree twice, its inner pairs are counted once for each end.
    """
    reach, same = math.sqrt(2 - 2 * cosine), one is two
    counts = np.zeros(len(one.ids), dtype=np.int64), np.zeros(len(two.ids), dtype=np.int64)
    links: list[tuple[np.ndarray, np.ndarray]] = []

    def take(i: np.ndarray, j: np.ndarray) -> None:
        for mine, node, other, size in ((0, i, j, two.sizes), (1, j, i, one.sizes)):
            if mine and same:
                break
            tree = (one, two)[mine]
            total = np.bincount(node, weights=size[other], minlength=len(tree.sizes)).astype(np.int64)
            for n in np.flatnonzero(total):
                counts[mine][tree.children[-1][n]] += total[n]
        links.append(_spanning(one.heads[i], two.heads[j]))

    def compare(i: int, j: int) -> None:
        mine, other = one.children[-1][i], two.children[-1][j]
        near = one.points[mine] @ two.points[other].T >= cosine
        counts[0][mine] += near.sum(axis=1)
        if not same:
            counts[1][other] += near.sum(axis=0)
        p, q = np.nonzero(near)
        if len(p):
            links.append(_spanning(one.ids[mine[p]], two.ids[other[q]]))

    def visit(level: int, other_level: int, mine: np.ndarray, others: np.ndarray) -> None:
        last, other_last = level == len(one.centres) - 1, other_level == len(two.centres) - 1
        for part in np.array_split(mine, -(-len(mine) // 512)):
            apart = 2 - 2 * (one.centres[level][part] @ two.centres[other_level][others].T)
            widest = reach + one.radii[level][part].max() + two.radii[other_level][others].max() + SLACK
            i, j = np.nonzero(apart <= widest ** 2)
            apart = np.sqrt(np.maximum(0, apart[i, j]))
            i, j = part[i], others[j]
            both = one.radii[level][i] + two.radii[other_level][j]
            open_pairs = apart <= reach + both + SLACK
            i, j, apart, both = i[open_pairs], j[open_pairs], apart[open_pairs], both[open_pairs]
            if last and other_last:
                whole = apart + both <= reach - SLACK
                if same:
                    whole |= i == j
                take(i[whole], j[whole])
                for x, y in zip(i[~whole], j[~whole]):
                    compare(x, y)
                continue
            for x in np.unique(i):
                next_mine = np.array([x]) if last else one.children[level][x]
                met = j[i == x]
                met = met if other_last else np.concatenate([two.children[other_level][y] for y in met])
                visit(level + (not last), other_level + (not other_last), next_mine, met)

    visit(0, 0, np.arange(len(one.centres[0])), np.arange(len(two.centres[0])))
    # Members of a last-level node all link with its centre.
    inner = [(t.ids[m], np.full(len(m), t.heads[n])) for t in (one,) if same
             for n, m in enumerate(t.children[-1]) if len(m) > 1]
    found = [pd.DataFrame({"a": t.ids, "b": t.ids, "n": c - same}) for t, c in zip((one, two)[:2 - same], counts)]
    found += [pd.DataFrame({"a": a, "b": b, "n": 0}) for a, b in links + inner]
    found = pd.concat(found)
    return found[(found["n"] > 0) | (found["a"] != found["b"])]


def combined(found: list[pd.DataFrame]) -> pd.DataFrame:
    """Rows (a, b, n) of many traversals as one row per count and one per id that links to a smaller one."""
    rows = pd.concat(found)
    counts = rows[rows["n"] > 0].groupby("a", as_index=False)["n"].sum()
    links = rows[rows["a"] != rows["b"]]
    a, b = _spanning(links["a"].to_numpy(), links["b"].to_numpy())
    return pd.concat([counts.assign(b=counts["a"]), pd.DataFrame({"a": a, "b": b, "n": 0})])[["a", "b", "n"]]


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95,
                    seed: int = 5) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    n_links counts the other vectors at ``cosine`` or more; component_id is the smallest key
    reachable over links; kept marks that vector.  A vector that is null, zero, or holds null
    or non-finite components links with nothing, and so do vectors of different lengths with each other.
    Keys must be unique and not null.

    ``vectors`` is read several times.  Each block's tree is stored once, and tasks that compare two
    blocks read both from there, so disk grows with the vectors and not with the pairs of blocks.
    """
    reach = math.sqrt(2 - 2 * cosine)
    kind = np.float32 if vectors.schema[vector].dataType == T.ArrayType(T.FloatType()) else np.float64
    # Spark's array<float> may hold nulls, which reach pandas as NaN.
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))

    def matrix(column: pd.Series) -> np.ndarray:
        return units(np.frombuffer(b"".join(column), dtype=kind).reshape(len(column), -1))

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[has_direction(v) for v in batch["vector"]]]
            yield pd.DataFrame({"id": batch["id"], "vector": [v.astype(kind).tobytes() for v in batch["vector"]],
                                "size": [len(v) for v in batch["vector"]]})

    usable = rows.mapInPandas(prepare, "id long, vector binary, size int")
    total = usable.count()
    cells = min(BLOCKS, max(6, -(-total // ROWS)))
    # Centres come from a sample of 16 vectors a cell; every vector is then compared.
    sample = usable.orderBy(F.xxhash64(F.lit(seed), "id")).limit(16 * cells).collect()
    centres: dict[int, np.ndarray] = {}
    for size in {r["size"] for r in sample}:
        points = matrix(pd.Series([r["vector"] for r in sample if r["size"] == size]))
        chosen, apart = [0], distance(points, points[:1])[:, 0]
        while len(chosen) < min(cells, len(points)) and apart.max() > reach:
            chosen.append(int(apart.argmax()))
            apart = np.minimum(apart, distance(points, points[chosen[-1:]])[:, 0])
        centres[size] = points[chosen]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby("size"):
                near = distance(matrix(part["vector"]), centres[size]) if size in centres else np.zeros((len(part), 1))
                yield part.assign(cell=near.argmin(axis=1))

    placed = usable.mapInPandas(assign, "id long, vector binary, size int, cell int")
    most = max(ROWS, -(-total // BLOCKS))
    parts = {(c["size"], c["cell"]): -(-c["count"] // most) for c in placed.groupBy("size", "cell").count().collect()}

    def split(size: pd.Series, cell: pd.Series, hashed: pd.Series) -> pd.Series:
        return pd.Series([h % parts.get((s, c), 1) for s, c, h in zip(size, cell, hashed)], dtype="int32")

    def build(block: tuple[int, int, int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        points = matrix(rows["vector"])
        radius = distance(points, centres[block[0]][[block[1]]]).max() if block[0] in centres else 0.0
        levels = nested_centres(points, reach).astype(np.int32)
        return pd.DataFrame([(*block, radius, rows["id"].to_numpy(np.int64).tobytes(), b"".join(rows["vector"]), levels.tobytes())])

    part = F.pandas_udf(split, "int")("size", "cell", F.pmod(F.xxhash64("id"), F.lit(1 << 40)))
    trees = written(placed.withColumn("part", part).groupBy("size", "cell", "part").applyInPandas(
        build, "size int, cell int, part int, radius double, ids binary, vectors binary, levels binary"), "trees")

    blocks = sorted(trees.select("size", "cell", "part", "radius").collect())
    of_size, cell, radius = (np.array([b[i] for b in blocks]) for i in (0, 1, 3))
    meets = []
    for i, (size, own, part_number, far) in enumerate(blocks):
        near = of_size[i:] == size
        if size in centres:
            apart = distance(centres[size][[own]], centres[size])[0]
            near[near] = (cell[i:][near] == own) | (apart[cell[i:][near]] <= far + radius[i:][near] + reach + SLACK)
        meets.append((size, own, part_number, i, (np.flatnonzero(near) + i).tolist()))
    meets = vectors.sparkSession.createDataFrame(meets, "size int, cell int, part int, block int, meets array<int>")
    tree = F.struct("size", "ids", "vectors", "levels")
    one, two = (trees.join(F.broadcast(meets), ["size", "cell", "part"]).select(*columns) for columns in (
        ("block", "meets", tree.alias("one")), (F.col("block").alias("other"), tree.alias("two"))))
    # Every task reads some blocks for either side; a join on a key would copy each block for all that it meets.
    pairs = one.hint("shuffle_replicate_nl").join(two, F.expr("array_contains(meets, other)")).select("block", "other", "one", "two")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(tree: dict) -> CoverTree:
            ids = np.frombuffer(tree["ids"], dtype=np.int64)
            points = units(np.frombuffer(tree["vectors"], dtype=kind).reshape(len(ids), -1))
            return CoverTree(ids, points, np.frombuffer(tree["levels"], dtype=np.int32).reshape(-1, len(ids)))

        held, mine, found = None, None, []
        for batch in batches:
            for block, other, first, second in zip(*batch.columns):
                if block != held:
                    held, mine = block, read(first.as_py())
                found.append(traverse(mine, mine if other == block else read(second.as_py()), cosine))
            found = [combined(found)] if found else []
        for rows in found:
            yield pa.RecordBatch.from_pandas(rows.astype("int64"), preserve_index=False)

    found = written(pairs.mapInArrow(compare, LINK), "vector-links")
    counts = found.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    lowest = components(found.select("a", "b")).select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return (rows.select("id").join(counts, "id", "left").join(lowest, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
