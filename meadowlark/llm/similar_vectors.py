"""Vectors that point nearly the same way, found through a small-world graph of pivots.

Some of the vectors, about one for each ``SHARD_VECTORS``, are pivots. They stand in a hierarchical navigable small-world
graph, in which every vector searches its nearest pivots and joins their shards. Vectors that share a pivot are compared,
and those of one shard lie near one another, so the work grows with the number of vectors and not with its square.

An audit sets how many pivots a vector joins. It takes links within a sample, and probes made from its vectors by turning
them until they are barely similar enough, so there is always something to find. The number grows until
``AUDIT_RECALL`` of each kind share a pivot; where too many pivots would be needed, all vectors are compared. No two
pivots are similar, so a large group of similar vectors has the same pivots and stays together.

A task returns how many links each vector has and one link to the group it belongs to, not all pairs, so a large
group of similar vectors costs no more rows than its members. A pair that shares several pivots counts at the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.llm.components import components
from meadowlark.llm.inputs import saved
from meadowlark.workspace import table_path

COSINE = 0.9
#: Vectors for each pivot, and pivots at most: one task builds their graph, and every task holds it.
SHARD_VECTORS, MOST_PIVOTS = 2048, 16384
#: Neighbours of a node, twice as many on the lowest layer; beam while building, and at least while searching.
NEIGHBOURS, BUILD_BEAM, BEAM = 12, 48, 24
#: Vectors searched in step; vectors that the audit takes, and the share of links that it has to find.
TOGETHER, AUDITED, AUDIT_RECALL = 512, 1024, 0.998
#: Vectors of a shard that one task compares with one another or with as many others, and pairs compared at a time.
BLOCK, PAIRS = 32768, 1 << 21


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors; ``layers`` holds neighbours, -1 for none."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors, self.entry = vectors, 0
        if layers is not None:
            self.layers = layers
            return
        n = len(vectors)
        heights = (-np.log(np.random.default_rng(n).random(n) + 1e-12) / np.log(NEIGHBOURS)).astype(int)
        heights[0] = self.top = heights.max(initial=0)
        self.layers = [np.full((n, NEIGHBOURS * (1 + (level == 0))), -1, np.int32) for level in range(self.top + 1)]
        done = 1
        while done < n:  # as many at a time as are there already, at most: they find one another through the older ones
            new = np.arange(done, min(n, done + max(1, min(done // 4, 256))))
            self._insert(new, heights[new])
            done = new[-1] + 1

    def _insert(self, new: np.ndarray, heights: np.ndarray) -> None:
        starts = np.full((len(new), 1), self.entry)
        for level in range(self.top, -1, -1):
            joins = np.flatnonzero(heights >= level)
            found, sims = self._beam(self.vectors[new], level, BUILD_BEAM if len(joins) else 1, starts)
            for i in joins:
                ids = found[i][found[i] >= 0]
                among = np.concatenate((ids, new[joins[joins < i]])) if level == 0 else ids
                self._link(new[i], among, level)
            starts = found[:, :1]

    def _chosen(self, node: int, others: np.ndarray, most: int) -> np.ndarray:
        """Neighbours in different directions, none nearer to one before it, for half the places; else the nearest."""
        sims = self.vectors[others] @ self.vectors[node]
        order = np.argsort(-sims, kind="stable")[:4 * most]
        others, sims = others[order], sims[order]
        between = self.vectors[others] @ self.vectors[others].T
        chosen, left = [], np.ones(len(others), bool)
        for i in range(len(others)):
            if left[i]:
                chosen.append(i)
                if len(chosen) == most // 2:
                    break
                left &= between[i] <= sims
        rest = np.delete(np.arange(len(others)), chosen)[:most - len(chosen)]
        return others[np.concatenate((chosen, rest)).astype(int)]

    def _link(self, node: int, others: np.ndarray, level: int) -> None:
        table = self.layers[level]
        most = table.shape[1]
        chosen = self._chosen(node, others, most // (1 + (level == 0)))
        table[node, :len(chosen)] = chosen
        for other in chosen:
            row = table[other]
            free = np.flatnonzero(row < 0)
            if len(free):
                row[free[0]] = node
            else:
                kept = self._chosen(other, np.append(row, node), most)
                row[:] = -1
                row[:len(kept)] = kept

    def _beam(self, queries: np.ndarray, level: int, width: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes found for each query, best first: all queries take one step at a time."""
        n, table = len(queries), self.layers[level]
        rows = np.arange(n)
        seen = np.zeros((n, len(self.vectors)), bool)
        ids, sims = np.full((n, width), -1), np.full((n, width), -np.inf, np.float32)
        ids[:, 0], sims[:, 0] = starts[:, 0], np.einsum("ij,ij->i", queries, self.vectors[starts[:, 0]])
        seen[rows, starts[:, 0]] = True
        waiting = sims.copy()
        while len(rows):
            best = waiting[rows].argmax(axis=1)
            going = waiting[rows, best] > -np.inf
            rows, best = rows[going], best[going]
            if not len(rows):
                break
            near = table[ids[rows, best]]
            waiting[rows, best] = -np.inf
            new = (near >= 0) & ~seen[rows[:, None], near]
            seen[rows[:, None], near] |= near >= 0
            score = np.where(new, np.einsum("ij,ikj->ik", queries[rows], self.vectors[near]), -np.inf)
            all_ids = np.concatenate((ids[rows], near), axis=1)
            all_sims = np.concatenate((sims[rows], score), axis=1)
            all_waiting = np.concatenate((waiting[rows], score), axis=1)
            kept = np.argpartition(-all_sims, width - 1, axis=1)[:, :width]
            line = np.arange(len(rows))[:, None]
            ids[rows], sims[rows], waiting[rows] = all_ids[line, kept], all_sims[line, kept], all_waiting[line, kept]
        order = np.argsort(-sims, axis=1, kind="stable")
        line = np.arange(n)[:, None]
        ids, sims = ids[line, order], sims[line, order]
        return np.where(sims > -np.inf, ids, -1), sims

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.full((len(queries), 1), self.entry)
        for level in range(len(self.layers) - 1, 0, -1):
            starts, _ = self._beam(queries, level, 1, starts)
        return self._beam(queries, 0, min(width, len(self.vectors)), starts)

    def nearest(self, queries: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest nodes found for each query, best first; the best again where fewer are found."""
        found = [self.search(queries[i:i + TOGETHER], max(BEAM, 2 * n))[0][:, :n] for i in range(0, len(queries), TOGETHER)]
        found = np.concatenate([np.zeros((0, n), int), *found])
        return np.where(found < 0, found[:, :1], found)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _apart(vectors: np.ndarray, least: float) -> np.ndarray:
    """Those of ``vectors`` that aren't similar to one kept before them."""
    kept = vectors[:0]
    for i in range(0, len(vectors), TOGETHER):
        some = vectors[i:i + TOGETHER]
        some = some[(some @ kept.T < least).all(axis=1)]
        similar, left = some @ some.T >= least, np.ones(len(some), bool)
        for j in range(len(some)):
            if left[j]:
                left[j + 1:] &= ~similar[j, j + 1:]
        kept = np.concatenate((kept, some[left]))
    return kept


def _turned(vectors: np.ndarray, towards: np.ndarray, least: float) -> np.ndarray:
    """``vectors`` turned until their similarity to what they were is just ``least``."""
    aside = towards - np.einsum("ij,ij->i", towards, vectors)[:, None] * vectors
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    turned = least * vectors + (1 - least ** 2) ** 0.5 * aside / np.maximum(length, 1e-9)
    return np.where(length > 1e-6, turned, vectors).astype(np.float32)  # a single number can't be turned


def _audited(graph: SmallWorld, tests: np.ndarray, least: float) -> int:
    """How many pivots each vector has to join so that similar ones share one; 0 if comparing all costs less."""
    a, b = np.nonzero(np.triu(tests @ tests.T >= least, 1))
    some = np.linspace(0, len(a) - 1, min(len(a), AUDITED)).astype(int)
    noise = np.random.default_rng(len(tests)).normal(size=tests.shape)
    pairs = [(tests[a[some]], tests[b[some]]), (tests, _turned(tests, noise, least)),
             (tests, _turned(tests, np.roll(tests, 1, axis=0), least))]
    joined, pivots = 4, len(graph.vectors)
    while joined < pivots and joined ** 2 <= 4 * pivots:
        if all(_share(graph.nearest(x, joined), graph.nearest(y, joined)).sum() >= AUDIT_RECALL * len(x) for x, y in pairs):
            return joined
        joined += joined // 2 if joined.bit_count() == 1 else joined // 3
    return 0


def _share(x: np.ndarray, y: np.ndarray, before: int | None = None) -> np.ndarray:
    """Whether each row of ``x`` has a pivot in common with that of ``y``, one below ``before`` if that is given."""
    shared = np.zeros(len(x), bool)
    for column in x.T:
        shared |= (y == column[:, None]).any(axis=1) & (before is None or column < before)
    return shared


def _build(table: pa.Table, least: float) -> pa.Table:
    """The graph of pivots for vectors of one length, from a sample of them."""
    table = table.sort_by("first")
    vectors = _unit(np.array(table["vector"].to_pylist(), np.float64)).astype(np.float32)
    vectors = vectors[np.random.default_rng(len(vectors)).permutation(len(vectors))]
    graph = SmallWorld(_apart(vectors[:table["pivots"][0].as_py()], least))
    joined = _audited(graph, vectors[-AUDITED:], least)
    if not joined:
        graph, joined = SmallWorld(vectors[:1]), 1
    return pa.table({"length": table["length"][:1], "n": table["n"][:1], "joined": pa.array([joined], pa.int32()), "vectors": [graph.vectors.tobytes()],
                     "layers": [[layer.tobytes() for layer in graph.layers]]})


def _graph(row: dict) -> SmallWorld:
    vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["length"])
    return SmallWorld(vectors, [np.frombuffer(x, np.int32).reshape(len(vectors), -1) for x in row["layers"]])


_ROUTED = "first long, copies long, length int, data binary, pivots array<int>"
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])


def _route(batches: Iterator[pa.RecordBatch], rows: list[dict]) -> Iterator[pa.RecordBatch]:
    """Every vector with the pivots it joins, in ascending order."""
    graphs = {row["length"]: (_graph(row), row["joined"]) for row in rows}
    for batch in batches:
        lengths = batch["length"].to_numpy()
        for length in np.unique(lengths).tolist():
            some = batch.filter(pa.array(lengths == length))
            exact = some["vector"].flatten().to_numpy().reshape(-1, length)
            single = exact.astype(np.float32)
            as_given = single if (single == exact).all() else exact  # half the bytes where the input has single precision
            graph, joined = graphs[length]
            pivots = np.sort(graph.nearest(_unit(exact).astype(np.float32), joined), axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [some["first"], some["copies"], some["length"], pa.array([v.tobytes() for v in as_given], pa.binary()),
                 pa.ListArray.from_arrays(np.arange(0, pivots.size + 1, joined, np.int32), pivots.ravel())], names=["first", "copies", "length", "data", "pivots"])


def _merged(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``groups``, the least member for each node, after links from ``a`` to ``b`` have joined some."""
    while True:
        x, y = groups[a], groups[b]
        apart = x != y
        if not apart.any():
            return groups
        top = np.arange(len(groups))
        np.minimum.at(top, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (top[top] != top).any():
            top = top[top]
        groups = top[groups]


def _compare(table: pa.Table, least: float) -> pa.Table:
    """Links within a block of a shard, or between two: rows (vector, null, links) and rows (vector, vector, 0) that join groups."""
    pivot, i, j, length = (table[c][0].as_py() for c in ("pivot", "i", "j", "length"))
    table = table.sort_by("block")
    ids, copies, block = (table[c].to_numpy() for c in ("first", "copies", "block"))
    exact = _unit(np.array([np.frombuffer(v, np.float32 if len(v) == 4 * length else np.float64)
                            for v in table["data"].to_pylist()], np.float64))
    near, pivots = exact.astype(np.float32), table["pivots"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    links, groups = np.zeros(len(ids)), np.arange(len(ids))
    end = len(ids) if i == j else int(np.searchsorted(block, j))
    step = max(1, PAIRS // len(ids))
    for start in range(0, end, step):
        first = start if i == j else end
        cosine = near[start:min(end, start + step)] @ near[first:].T
        # Double precision decides where single precision can't.
        a, b = np.nonzero(cosine >= least - 1e-5)
        unsure = cosine[a, b] < least + 1e-5
        a, b = a + start, b + first
        real = (a < b) & (ids[a] != ids[b])
        real[unsure] &= np.einsum("ij,ij->i", exact[a[unsure]], exact[b[unsure]]) >= least
        a, b = a[real], b[real]
        here = pivots[a, 0] == pivot
        other = np.flatnonzero(pivots[a, 0] != pivots[b, 0])
        here[other] = ~_share(pivots[a[other]], pivots[b[other]], pivot)
        a, b = a[here], b[here]
        links += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        groups = _merged(groups, a, b)
    linked, joined = np.flatnonzero(links), np.flatnonzero(groups != np.arange(len(ids)))
    return pa.table([pa.array(np.concatenate((ids[linked], ids[joined]))),
                     pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(ids[groups[joined]], pa.int64())]),
                     pa.array(np.concatenate((links[linked], np.zeros(len(joined)))).astype(np.int64))], schema=_LINKS)


def similar_vectors(table: DataFrame, least: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``table`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other vectors of at least ``least`` cosine, ``component_id`` is the least ``vec_id`` that links
    reach, and ``kept`` marks that one. Vectors of different lengths have no cosine. Vectors that are null, empty or
    zero, or hold a null or a number that isn't finite, link with nothing. Rows that repeat a ``vec_id`` are compared
    like others and have one result, with the most links and the least component; other columns are ignored; no rows
    give no rows.
    """
    vector = F.col("vector")
    rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where((F.size("vector") > 0) & finite & F.exists(vector, lambda x: x != 0))
    # Equal vectors are searched once; the aggregate reduces them before any shuffle.
    classes = saved(usable.groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                    .withColumn("length", F.size("vector")))
    sizes = classes.groupBy("length").agg(F.count("*").alias("n")).withColumn(
        "pivots", F.least(F.ceil(F.col("n") / SHARD_VECTORS), F.lit(MOST_PIVOTS)))
    sample = classes.join(F.broadcast(sizes), "length").where(F.pmod(F.xxhash64("vector"), "n") < F.col("pivots") + AUDITED)
    graphs = [row.asDict() for row in sample.select("length", "n", "first", "vector", "pivots").groupBy("length").applyInArrow(
        lambda table: _build(table, least), "length int, n long, joined int, vectors binary, layers array<binary>").collect()]
    routed = saved(classes.mapInArrow(lambda batches: _route(batches, graphs), _ROUTED))

    # A shard too large for one task is compared block by block.
    members = routed.withColumn("pivot", F.explode(F.array_distinct("pivots")))
    blocks = members.groupBy("length", "pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = members.join(F.broadcast(blocks), ["length", "pivot"]).withColumn("block", F.pmod(F.xxhash64("data"), "blocks")) \
        .withColumn("other", other).withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    shard = ["length", "pivot", "i", "j"]
    # Comparing takes long for its bytes, so adaptive execution must not put many shards into one task.
    tasks = max(4 * table.sparkSession.sparkContext.defaultParallelism, sum(g["n"] * g["joined"] for g in graphs) >> 18)
    links = saved(placed.repartition(tasks, *shard).groupBy(*shard).applyInArrow(
        lambda table: _compare(table, least), "a long, b long, n long"))

    counts = links.where("b IS NULL").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    groups = components(links.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "first")
    linked = classes.join(counts, "first", "left").join(groups, "first", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    found = usable.join(linked, "vector").groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return table.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of the embeddings table, whatever the labels."""
    return similar_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
