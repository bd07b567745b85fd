"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Equal vectors are one class with a count, so copies are compared once.  Centroids are fitted on
a bounded sample, and every class belongs to the cell of its nearest centroid.  Two vectors in
different cells can only be as similar as the threshold if one of them lies within half their
largest distance of the plane between the two centroids; such a vector also visits the other
cell.  Comparing members cell by cell therefore finds every link, not most.

A cell's members are dealt into parts of at most ``part_rows``, and pairs of parts meet in one
task each.  A task multiplies tiles of its rows and gives back link counts and a spanning
forest, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.components import connected_components
from martkit.llm.staging import saved
from martkit.session import table

TILE = 1024
#: Products in single precision this close to the threshold are repeated in double precision.
CLOSE = 1e-4


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of very small or large numbers stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(units: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """At most ``cells`` unit centroids of unit vectors."""
    centroids = units[:cells].copy()
    for _ in range(rounds):
        nearest = (units @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, units)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
    return np.unique(centroids, axis=0)


def cell_members(units: np.ndarray, centroids: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and a table of the cells that it visits."""
    nearness = units @ centroids.T
    home = nearness.argmax(axis=1)
    apart = np.linalg.norm(centroids[:, None] - centroids, axis=2)
    from_plane = nearness[np.arange(len(units)), home][:, None] - nearness
    visits = from_plane <= (np.sqrt(2 - 2 * threshold) / 2 + 1e-6) * apart[home]
    visits[np.arange(len(units)), home] = False
    return home, visits


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _compare(rows: pa.Table, threshold: float) -> pa.Table:
    """Links of one pair of parts: weighted counts, and a root for each linked row."""
    ids, copies, part, home, cell = (rows[c].to_numpy() for c in ("id", "copies", "part", "home", "cell"))
    order = np.argsort(part, kind="stable")
    ids, copies, part, home, cell = (x[order] for x in (ids, copies, part, home, cell))
    units = unit_rows(_matrix(rows["vector"].combine_chunks()))[order]
    single = units.astype(np.float32)
    native = home == cell
    visited = rows["visits"].combine_chunks().take(pa.array(order))
    visits = np.zeros((len(ids), max(int(home.max()), 0) + 1), bool)
    at = np.repeat(np.arange(len(ids)), visited.value_lengths().to_numpy(zero_copy_only=False))
    there = visited.flatten().to_numpy(zero_copy_only=False)
    visits[at[there < visits.shape[1]], there[there < visits.shape[1]]] = True

    within = part[0] == part[-1]
    split = 0 if within else int(np.searchsorted(part, part[-1]))
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    home_at = np.maximum(home, 0)  # cells of other lengths, below 0, have no visitors
    for a in range(0, len(ids) if within else split, TILE):
        rows_a = np.arange(a, min(a + TILE, len(ids) if within else split))
        for b in range(a if within else split, len(ids), 8 * TILE):
            rows_b = np.arange(b, min(b + 8 * TILE, len(ids)))
            product = single[rows_a] @ single[rows_b].T
            i, j = np.nonzero(product >= threshold - CLOSE)
            close = product[i, j] < threshold + CLOSE
            i, j = rows_a[i], rows_b[j]
            sure = ~close
            sure[close] = np.einsum("ij,ij->i", units[i[close]], units[j[close]]) >= threshold
            # Two visitors meet elsewhere.  If both ends visit each other's cell, the lower cell counts the link.
            once = (i < j) & np.where(native[i], native[j] | ~visits[i, home_at[j]] | (cell[i] < home[j]),
                                      native[j] & (~visits[j, home_at[i]] | (cell[j] < home[i])))
            i, j = i[sure & once], j[sure & once]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            while len(i := i[(apart := root[i] != root[j])]):
                j = j[apart]
                low = np.minimum(root[i], root[j])
                np.minimum.at(root, root[i], low)
                np.minimum.at(root, root[j], low)
                root = root[root]
    while (root[root] != root).any():
        root = root[root]
    linked = np.flatnonzero(links)
    return pa.table({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})


def _usable() -> Column:
    """Whether a row of ``id`` and ``vector`` can link with others."""
    numbers = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    return F.coalesce(F.col("id").isNotNull() & (F.size("vector") > 0) & numbers, F.lit(False))


def vector_groups(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", threshold: float = 0.95,
                  cell_rows: int = 4096, most_cells: int = 4096, sample: int = 20_000, part_rows: int = 16_384) -> DataFrame:
    """``(<vec_id>, n_links, component_id)`` for every row.

    Rows are linked if the cosine of their vectors is at least ``threshold``; ``component_id`` is
    the smallest id that links reach.  Rows without an id or a vector, and vectors that are
    empty, zero, or hold null or non-finite numbers, link with nothing.  Vectors of different
    lengths are never linked.  Centroids are fitted on at most ``sample`` vectors, chosen by a
    hash of their ids, one for every ``cell_rows`` vectors up to ``most_cells``.
    """
    rows = rows.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector"))
    keyed = rows.where(_usable()).select("id", "vector", F.xxhash64("vector").alias("h"), F.xxhash64(F.lit(1), "vector").alias("k"))
    keys = saved(keyed.select("id", "h", "k"), "vector-keys")
    classes = saved(keyed.groupBy("h", "k").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")),
                    "vector-classes")
    lengths = classes.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    length, cells = (lengths.length, min(most_cells, -(-lengths.n // cell_rows))) if lengths else (0, 1)
    fitted = classes.where(F.size("vector") == length).orderBy(F.xxhash64("id")).limit(sample).select("vector").toArrow()["vector"]
    centroids = spherical_kmeans(unit_rows(_matrix(fitted.combine_chunks())), cells) if lengths else np.zeros((1, 1))

    kind = classes.schema["vector"].dataType.simpleString()
    member = f"id bigint, copies bigint, vector {kind}, home int, visits array<int>"

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                home, visits = np.zeros(len(part), np.int64), np.zeros((len(part), 0), bool)
                if size == length:
                    home, visits = cell_members(unit_rows(_matrix(part["vector"])), centroids, threshold)
                else:
                    home -= size  # other lengths have a cell each
                ends = np.concatenate(([0], np.cumsum(visits.sum(axis=1)))).astype(np.int32)
                cells = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(visits)[1].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part["id"], part["copies"], part["vector"], pa.array(home.astype(np.int32)), cells],
                                                 ["id", "copies", "vector", "home", "visits"])

    members = saved(classes.select("id", "copies", "vector").mapInArrow(assign, member), "cell-members")
    placed = members.select("*", F.explode(F.concat(F.array("home"), "visits")).alias("cell"))
    counts = {r["cell"]: r["n"] for r in placed.groupBy("cell").agg(F.count("*").alias("n")).collect()}  # one row per cell
    full = {c: -(-n // part_rows) for c, n in counts.items() if n > part_rows}
    parts = F.coalesce(F.create_map(*[F.lit(x) for pair in full.items() for x in pair])[F.col("cell")], F.lit(1)) if full else F.lit(1)
    placed = placed.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = saved(placed.groupBy("cell", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
                  .applyInArrow(lambda rows: _compare(rows, threshold), "id bigint, links bigint, root bigint"), "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    result = classes.select("h", "k", "id", "copies").join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    result = saved(result.select("h", "k", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                 F.coalesce("component", "id").alias("component_id")), "vector-results")
    linked = keys.join(result, ["h", "k"]).select("id", "n_links", "component_id")
    alone = rows.where(~_usable()).select("id", F.lit(0).cast("long"), "id")
    return linked.union(alone).withColumnRenamed("id", vec_id)


def drop_near_duplicates(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", **options: float) -> DataFrame:
    """The rows that represent their groups: those with the smallest id."""
    kept = vector_groups(rows, vec_id, vector, **options).where(F.col(vec_id) == F.col("component_id"))
    return rows.join(kept.select(vec_id).distinct(), vec_id, "left_semi")


def vector_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and representative of every embedding."""
    found = vector_groups(table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
