"""Near-duplicate vectors by sorted projection passes.

Each pass hashes a vector, less the mean of all, to the signs of its projections on random
directions, most significant first, and sorts all vectors by these bits.  Vectors that point the same way come close together, so
each is compared with a bounded window of neighbours, by cosine in double precision.  Passes
with other directions find what one misses.  They go on, some at a time, until hardly any pair can be
missing, judged by how fast the new ones get fewer; so large and crowded tables get more.  The verified
pairs of all passes are united into components, within which links are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.common import number_within, read_table, settle
from fleetlens.llm.components import components, local_links

PASSES = 8  # in a round
WINDOW = 1024  # neighbours on each side at least half of this
BLOCK = 1024  # members of a component that are compared with each other at once
LARGEST_BLOCK = 8192  # the same in a component of very many, which is cut into 16 blocks or more
MISSING = 0.001  # share of all joined vectors that may still be unjoined when passes end


def _vectors(column: pa.Array) -> np.ndarray:
    """A list column as a matrix of unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and sum of the unit vectors of each length in a partition."""
    sums: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        sizes = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes).tolist():
            rows = _vectors(batch.filter(pa.array(sizes == size))["vector"])
            n, total = sums.get(size, (0, 0.0))
            sums[size] = n + len(rows), total + rows.sum(axis=0)
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in sums.values()]), pa.array([x.tolist() for _, x in sums.values()])], ["n", "total"])


def _means(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Mean of the unit vectors of each length."""
    sums: dict[int, tuple[int, np.ndarray]] = {}
    for row in vectors.select("vector").mapInArrow(_sums, "n long, total array<double>").toLocalIterator():
        n, total = sums.get(len(row.total), (0, 0.0))
        sums[len(row.total)] = n + row.n, total + np.array(row.total)
    return {size: total / n for size, (n, total) in sums.items()}


def _projected(turns: range, seed: int, means: dict[int, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = (1 << np.arange(62, -1, -1)).astype(np.int64)
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                rows = _vectors(part["vector"]) - means[int(size)]
                for turn in turns:
                    directions = np.random.default_rng([seed, turn, int(size)]).standard_normal((int(size), 63))
                    order = (rows @ directions > 0) @ weights
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), turn * 100_000 + size, np.int32)), pa.array(order), part["node"], part["vector"]],
                        ["turn", "place", "node", "vector"],
                    )

    return run


def _near(rows: np.ndarray, least: float):
    return np.nonzero(np.triu(rows @ rows.T >= least, 1))


def _windows(least: float, window: int):
    """Links between neighbours, from batches sorted by turn and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for turn in np.unique(batch["turn"].to_numpy()):
                part = pa.Table.from_batches([batch.filter(pa.array(batch["turn"].to_numpy() == turn))])
                if held is not None and held["turn"][0].as_py() == turn:
                    part = pa.concat_tables([held, part])
                half = window // 2
                for start in range(0, max(1, len(part) - half), half):
                    near = part.slice(start, window).combine_chunks()
                    member, first = local_links(*_near(_vectors(near["vector"].chunk(0)), least), len(near))
                    node = near["node"].to_numpy()
                    yield pa.RecordBatch.from_arrays([pa.array(node[member]), pa.array(node[first])], ["a", "b"])
                held = part.slice(max(0, len(part) - half))

    return run


def _count_links(least: float):
    """Copies linked to each member of one pair of blocks of a component."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows, side = _vectors(table["vector"].combine_chunks()), table["side"].to_numpy()
        copies = table["copies"].to_numpy()
        one, other = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        same, links = key[1].as_py() == key[2].as_py(), np.zeros(len(rows), np.int64)
        for i in range(0, len(one), BLOCK):
            for j in range(0, len(other), BLOCK):
                a, b = one[i : i + BLOCK], other[j : j + BLOCK]
                near = rows[a] @ rows[b].T >= least
                if same:
                    near &= a[:, None] != b
                else:
                    links[b] += copies[a] @ near
                links[a] += near @ copies[b]
        return pa.table({"node": table["node"].to_numpy(), "links": links})

    return run


def near_vectors(vectors: DataFrame, least: float = 0.95, passes: int = PASSES, window: int = WINDOW, seed: int = 11, missing: float = MISSING) -> DataFrame:
    """Links and component of each row of ``vectors`` (vec_id, embedding).

    Vectors are compared with those of the same length.  Null, empty and zero vectors and those with
    null or non-finite components link with nothing.  Equal vectors are compared once, for all.
    Rounds of ``passes`` passes are made until at most a share of ``missing`` is likely unjoined.
    ``n_links`` counts the other vectors of the component with a cosine of ``least`` or more.
    Different vectors under one vec_id are told apart.  A component is named by its smallest vec_id;
    nulls do not count, unless it has nothing else, and then its id is null.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.coalesce(F.forall("vector", number) & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(sound, F.transform("vector", lambda x: x + 0.0)))
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = settle(distinct.withColumn("node", F.monotonically_increasing_id()))

    means, joined, fresh, start, groups = _means(distinct), 0, 0, 0, None
    while True:
        run = _projected(range(start, start + passes), seed, means)
        projected = settle(distinct.select("node", "vector").mapInArrow(run, "turn int, place long, node long, vector array<double>"))
        ordered = projected.repartitionByRange("turn", "place", "node").sortWithinPartitions("turn", "place", "node")
        links = ordered.mapInArrow(_windows(least, window), "a long, b long")
        groups = settle(components(links if groups is None else links.union(groups)))
        before, joined = joined, groups.where("node <> component").count()
        last, fresh = fresh, joined - before
        # If each round finds the same share of what is left, this many are still to come.
        if not fresh or fresh < last and fresh**2 / (last - fresh) <= missing * joined:
            break
        start += passes

    members = number_within(distinct.join(groups, "node"), ["component"], "node", "rank")
    size = F.least(F.greatest(F.ceil(F.count("*") / 16), F.lit(BLOCK)), F.lit(LARGEST_BLOCK))
    parts = settle(members.groupBy("component").agg(size.alias("size"), F.ceil(F.count("*") / size).alias("blocks"), F.min("first").alias("component_id")))
    # Each block meets itself and every other block of its component once.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    block = F.floor(F.col("rank") / F.col("size")).alias("block")
    meeting = members.join(parts, "component").select("component", "node", "vector", "copies", block, other).select(
        "component", "node", "vector", "copies",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1).alias("side"),
    )
    counted = meeting.groupBy("component", "low", "high").applyInArrow(_count_links(least), "node long, links long")
    links = counted.groupBy("node").agg(F.sum("links").alias("links"))
    named = groups.join(parts, "component").select("node", "component_id")
    known = settle(distinct.join(named, "node", "left").join(links, "node", "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first").alias("component_id")
    ))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector of ``embeddings`` at a cosine of 0.95."""
    return near_vectors(read_table(spark, folder, "embeddings"))
