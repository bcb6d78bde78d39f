"""Approximate nearest neighbours by largest inner product.

``build_index`` deals vectors into lists around centroids that are fitted on a bounded sample.
``nearest`` looks up each query in its nearest lists. There the vectors are rotated at random and
compared in blocks of columns: after each block a candidate is abandoned if its partial distance
would be too unlikely for a neighbour. What is left is scored on the original vectors.

Equal vectors are kept as one entry with the smallest of their ids, so that a vector that
stands in a large share of all rows is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalake.session import RunFolder

#: Most vectors that centroids, rotation and the number of lists to probe are fitted on.
SAMPLE = 20_000
#: Of these, most vectors that give each query a first bound on its neighbours' scores. They are
#: a tenth of all at most, so that far more vectors than are asked for reach the bound.
FIRST = 4_000
#: Share of the sample's true neighbours that the probed lists must hold.
COVERED = 0.975
#: Chance that one test abandons a true neighbour.
RISK = 0.001
#: Columns that are compared at once, and vectors that one task holds at once.
COLUMNS, HELD = 16, 20_000


def usable(vectors: DataFrame, width: int) -> DataFrame:
    """Vectors of ``width`` finite numbers that aren't all zero, with an id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") == width) & finite & F.exists("embedding", lambda x: x != 0))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass
class Scan:
    """What the tasks need to compare vectors. Its size depends on the sample alone.

    A further column makes all vectors equally long, so that the largest inner product is the
    smallest distance."""

    centroids: np.ndarray
    rotation: np.ndarray
    longest: float
    first: np.ndarray
    probes: int
    blocks: list[tuple[int, int, float]]

    def levelled(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(1), 0))
        return np.column_stack((vectors, rest))

    def lists(self, levelled: np.ndarray, n: int = 1) -> np.ndarray:
        """The ``n`` nearest lists of each vector, nearest first."""
        far = (self.centroids ** 2).sum(1) - 2 * levelled @ self.centroids.T
        return np.argsort(far, axis=1, kind="stable")[:, :n]

    def bound(self, queries: np.ndarray, probed: np.ndarray, k: int) -> np.ndarray:
        """A score that at least ``k`` vectors of the probed lists reach for each query.
        ``probed`` says which lists each query probes."""
        if len(self.first) < k:
            return np.full(len(queries), -np.inf)
        own = self.lists(self.levelled(self.first))[:, 0]
        scores = np.where(probed[:, own], queries @ self.first.T, -np.inf)
        return np.partition(scores, len(own) - k, axis=1)[:, len(own) - k]

    def candidates(self, queries: np.ndarray, vectors: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and vector that no test abandons. Both are levelled and rotated;
        ``limits`` has the squared distance that a neighbour of each query has at most."""
        far, pairs = np.zeros((len(queries), len(vectors))), None
        alive = np.ones(far.shape, bool)
        for start, end, share in self.blocks:
            q, v = queries[:, start:end], vectors[:, start:end]
            if pairs is None:  # while most are left, all at once takes less than picking them out
                far += (q ** 2).sum(1)[:, None] + (v ** 2).sum(1) - 2 * q @ v.T
                alive &= far <= (limits * share)[:, None]
                if alive.sum() * 8 < alive.size:
                    pairs = np.nonzero(alive)
                    left = far[pairs]
            else:
                i, j = pairs
                left = left + ((q[i] - v[j]) ** 2).sum(1)
                stay = left <= limits[i] * share
                pairs, left = (i[stay], j[stay]), left[stay]
        return np.nonzero(alive) if pairs is None else pairs


def fit(sample: np.ndarray, n: int, longest: float, k: int, seed: int = 0) -> Scan:
    """Fit centroids, and find how many lists to probe, on a sample of ``n`` different vectors."""
    rng = np.random.default_rng(seed)
    width = sample.shape[1] + 1
    cuts = [*range(0, width - COLUMNS // 2, COLUMNS), width]
    # After a random rotation, the share of a distance that lies in some columns follows a beta distribution.
    blocks = [(a, b, 1 + 1e-9 if b == width else float(np.quantile(rng.beta(b / 2, (width - b) / 2, 200_000), 1 - RISK)))
              for a, b in zip(cuts, cuts[1:], strict=False)]
    scan = Scan(np.zeros((1, width)), np.linalg.qr(rng.normal(size=(width, width)))[0], longest,
                sample[:min(FIRST, n // 10)], 1, blocks)
    points = scan.levelled(sample)
    lists = int(min(max(1, n ** 0.5 / 2), SAMPLE / 40))
    scan.centroids = points[rng.choice(len(points), lists, replace=False)]
    for _ in range(8):
        own = scan.lists(points)[:, 0]
        sizes = np.bincount(own, minlength=len(scan.centroids))
        sums = np.stack([np.bincount(own, column, len(sizes)) for column in points.T], 1)
        scan.centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], scan.centroids)
    own, some = scan.lists(points)[:, 0], np.arange(min(400, len(sample)))
    scores = sample[some] @ sample.T
    scores[some, some] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
    place = np.argsort(scan.lists(scan.levelled(sample[some], query=True), len(scan.centroids)), axis=1)
    needed = np.take_along_axis(place, own[near], 1)
    covered = np.cumsum(np.bincount(needed.ravel(), minlength=len(scan.centroids))) / max(needed.size, 1)
    scan.probes = min(int(np.searchsorted(covered, COVERED)) + 1, len(scan.centroids))
    return scan


@dataclass
class Index:
    """``entries`` has ``entry`` (the smallest id of equal vectors), ``ids`` (their ``k`` + 1
    smallest), ``embedding`` and ``list``. ``sizes`` has the number of entries of each list."""

    entries: DataFrame
    scan: Scan
    sizes: np.ndarray
    width: int
    k: int


def build_index(vectors: DataFrame, k: int = 20) -> Index | None:
    """Index every usable row of ``vectors`` (``vec_id``, ``embedding``) for searches of up to ``k``
    neighbours. Vectors take no part if they are null, all zero, not as wide as most others, or
    hold a null or non-finite number. Returns None if none are left. Further columns are ignored."""
    spark, folder = vectors.sparkSession, RunFolder(vectors.sparkSession, "neighbours")
    common = vectors.groupBy(F.size("embedding").alias("width")).count().where("width > 0").orderBy(F.desc("count"), "width").first()
    if common is None:
        return None
    width = common.width
    order = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    equal = usable(vectors, width).withColumn("copy", order).where(F.col("copy") <= k + 1)
    entries = folder.keep(equal.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                          .select(F.col("ids")[0].alias("entry"), "ids", "embedding"), "entries")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    n, longest = entries.agg(F.count(F.lit(1)), F.max(length)).first()
    if not n:
        return None
    draw = F.pmod(F.xxhash64(F.lit("sample"), "entry"), F.lit(1 << 30)) / float(1 << 30)
    sample = entries.where(draw * n < SAMPLE).orderBy(F.xxhash64("entry")).select("embedding").toArrow()
    scan = fit(_matrix(sample.column(0).combine_chunks(), width), n, longest, k)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = scan.lists(scan.levelled(_matrix(batch.column("embedding"), width)))[:, 0]
            yield batch.append_column("list", pa.array(own, pa.int32()))

    kind = entries.schema["entry"].dataType.simpleString()
    dealt = folder.keep(entries.mapInArrow(assign, f"entry {kind}, ids array<{kind}>, embedding array<double>, list int"), "lists")
    sizes = np.zeros(len(scan.centroids), np.int64)
    for row in dealt.groupBy("list").count().collect():  # one row per list
        sizes[row["list"]] = row["count"]
    return Index(dealt, scan, sizes, width, k)


def _search(index: Index, queries: DataFrame) -> DataFrame:
    """Candidates of each different query vector: ``query``, ``entry`` and ``score``."""
    scan, sizes, width, k = index.scan, index.sizes, index.width, index.k
    parts = np.maximum(1, -(-sizes // HELD))  # a large list is dealt to several cells
    firsts = np.concatenate(([0], np.cumsum(parts)))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                vectors = _matrix(some.column("embedding"), width)
                order = scan.lists(scan.levelled(vectors, query=True), len(sizes))
                enough = (np.cumsum(sizes[order], axis=1) <= k).sum(1) + 1  # lists may hold less than is asked for
                taken = np.arange(len(sizes)) < np.maximum(scan.probes, enough)[:, None]
                probed = np.zeros(order.shape, bool)
                np.put_along_axis(probed, order, taken, 1)
                least = scan.bound(vectors, probed, k + 1)
                cells = [np.flatnonzero(row) for row in np.repeat(probed, parts, axis=1)]
                rows = pa.array(np.repeat(np.arange(len(cells)), [len(c) for c in cells]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(cells), pa.int64()), pa.array(np.ones(len(rows), bool)), some.column("query").take(rows),
                     pa.array(least).take(rows), some.column("embedding").take(rows)], ["cell", "asks", "id", "least", "embedding"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, ready = None, [], None
        for batch in batches:
            cells, asks = batch.column("cell").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = [*np.flatnonzero(np.diff(cells, prepend=-1) | np.diff(asks.astype(int), prepend=-1)), len(cells)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                run = batch.slice(start, end - start)
                if cells[start] != cell:
                    cell, held, ready = cells[start], [], None
                if not asks[start]:  # the vectors of a cell come first
                    held.append((run.column("id").to_numpy(), _matrix(run.column("embedding"), width)))
                elif held:
                    if ready is None:
                        ids, vectors = (np.concatenate(x) for x in zip(*held, strict=True))
                        ready = ids, vectors, scan.levelled(vectors) @ scan.rotation
                    for at in range(0, run.num_rows, 256):
                        yield _best(run.slice(at, 256), *ready)

    def _best(asked: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray, rotated: np.ndarray) -> pa.RecordBatch:
        queries = _matrix(asked.column("embedding"), width)
        limits = (queries ** 2).sum(1) + scan.longest ** 2 - 2 * asked.column("least").to_numpy()
        i, j = scan.candidates(scan.levelled(queries, query=True) @ scan.rotation, rotated, limits * (1 + 1e-9) + 1e-9)
        scores = (queries[i] * vectors[j]).sum(1)
        order = np.lexsort((ids[j], -scores, i))
        i, j, scores = i[order], j[order], scores[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        top = place <= k
        return pa.RecordBatch.from_arrays([asked.column("id").take(pa.array(i[top])), pa.array(ids[j[top]]), pa.array(scores[top])],
                                          ["query", "entry", "score"])

    part = F.pmod(F.xxhash64("entry"), F.element_at(F.lit([int(p) for p in parts]), F.col("list") + 1))
    first = F.element_at(F.lit([int(x) for x in firsts[:-1]]), F.col("list") + 1)
    vectors = index.entries.select((first + part).cast("bigint").alias("cell"), F.lit(False).alias("asks"), F.col("entry").cast("bigint").alias("id"),
                                   F.lit(0.0).alias("least"), "embedding")
    asked = queries.select(F.col("query").cast("bigint").alias("query"), "embedding").mapInArrow(
        probe, "cell bigint, asks boolean, id bigint, least double, embedding array<double>")
    rows = vectors.unionByName(asked).repartition("cell").sortWithinPartitions("cell", "asks")
    return rows.mapInArrow(compare, "query bigint, entry bigint, score double")


def nearest(index: Index, queries: DataFrame) -> DataFrame:
    """The nearest indexed vectors of every usable row of ``queries`` (``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` from 1 to the ``k`` of the index, ``vec_id`` and ``score``, the
    inner product. Ties go to the smaller id. The row with the query's own id is left out.
    Equal queries are searched once."""
    k, far = index.k, (-F.col("score")).alias("far")
    rows = usable(queries, index.width)
    different = rows.groupBy("embedding").agg(F.min("vec_id").alias("query"))

    def closest(found: DataFrame, column: str) -> DataFrame:
        near = F.slice(F.sort_array(F.collect_list(F.struct(far, F.col(column).alias("vec_id")))), 1, k + 1)
        return found.groupBy("query").agg(near.alias("near"))

    # Equal vectors stand behind one entry: name them before the last choice.
    entries = closest(_search(index, different), "entry").select("query", F.explode("near").alias("n"))
    copies = index.entries.where(F.size("ids") > 1).select("entry", "ids")
    named = entries.join(copies, F.col("n.vec_id") == F.col("entry"), "left").select(
        "query", (-F.col("n.far")).alias("score"), F.explode(F.coalesce("ids", F.array("n.vec_id"))).alias("member"))
    asked = rows.join(different, "embedding").select(F.col("vec_id").alias("query_id"), "query")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    found = asked.join(closest(named, "member"), "query").select("query_id", F.posexplode(others).alias("place", "n"))
    return found.select("query_id", (F.col("place") + 1).alias("rank"), F.col("n.vec_id").alias("vec_id"), (F.lit(0.0) - F.col("n.far")).alias("score"))


def neighbours(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of each row whose ``vec_id`` is divisible by ``every``."""
    index = build_index(vectors, k)
    if index is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    return nearest(index, vectors.where(F.col("vec_id") % every == 0))
