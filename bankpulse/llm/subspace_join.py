"""Near-duplicate vectors: a pigeonhole join over low-dimensional blocks of rotated vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import connected_components, join_roots

BLOCK_DIMS = 16
HELD_ROWS = 4096     # vectors of a range that one comparison holds
PASSING_ROWS = 1024  # vectors compared with them at once
SLACK = 1e-6         # rounding allowed in the block filter; links are decided in double precision


def rotation(dims: int, seed: int = 29) -> np.ndarray:
    """A random rotation, which spreads a vector's length evenly over its blocks."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))[0]


def block_starts(dims: int) -> np.ndarray:
    return np.arange(0, dims, BLOCK_DIMS)


def block_limits(dims: int, least: float) -> np.ndarray:
    """Squared distance that each block may have, in proportion to its coordinates.

    Unit vectors with cosine ``least`` are 2 - 2 * least apart, squared. If every block were over its
    part, the sum would be over the whole, so a link is within the limit in one block at least.
    """
    sizes = np.diff(np.append(block_starts(dims), dims))
    return 2 * (1 - least) * sizes / dims + SLACK


def _pack(vector: np.ndarray | None) -> tuple[int, bytes | None]:
    """Dimensions and bytes of a vector; no bytes where it has no direction."""
    if vector is None or not len(vector):
        return 0, None
    row = np.array([np.nan if x is None else x for x in vector], "<f8")
    largest = np.abs(row).max()
    if not np.isfinite(largest) or not largest:
        return len(row), None
    row = np.ldexp(row, -np.frexp(largest)[1]) + 0.0  # a power of two keeps all digits
    short = row.astype("<f4")
    return len(row), (short if (short == row).all() else row).tobytes()


def _unit(packed: pd.Series, dims: int) -> np.ndarray:
    rows = np.stack([np.frombuffer(x, "<f4" if len(x) == 4 * dims else "<f8") for x in packed]).astype("float64")
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _packed(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            dims, packed = zip(*map(_pack, batch["vector"])) if len(batch) else ((), ())
            yield pd.DataFrame({"id": batch["id"], "dims": dims, "packed": packed})

    return (vectors.select(F.col(id_col).cast("string").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .mapInPandas(pack, "id string, dims int, packed binary").withColumn("id", F.col("id").cast("long")))


def _meetings(classes: DataFrame, least: float) -> DataFrame:
    """Copies of the vectors at the places (``dims, block, cell, chunk``) where they are compared.

    A block's first coordinate is cut into ranges as wide as the block's distance limit, so near vectors are
    in one range or in neighbours. Ranges with many vectors are dealt into chunks. Each vector is held in
    its own chunk and passes through the earlier chunks of its range and all chunks of the next range: each
    pair meets once in a block.
    """
    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, some in batch.groupby("dims"):
                turned = _unit(some["packed"], dims) @ rotation(dims)
                for block, (first, limit) in enumerate(zip(block_starts(dims), block_limits(dims, least))):
                    yield some.assign(block=block, cell=np.floor(turned[:, first] / np.sqrt(limit) / (1 + 1e-9)).astype(int))

    rows = cut_lineage(classes.mapInPandas(cells, "id long, copies long, dims int, packed binary, block int, cell int"))
    sizes = rows.groupBy("dims", "block", "cell").agg(F.ceil(F.count(F.lit(1)) / HELD_ROWS).cast("int").alias("chunks"))
    sizes = cut_lineage(sizes)  # a few ranges per block, whatever the number of vectors
    after = sizes.select("dims", "block", (F.col("cell") - 1).alias("cell"), F.col("chunks").alias("next_chunks"))
    own = F.pmod(F.xxhash64("id"), "chunks").cast("int")
    place = lambda cell, chunk, passing: F.struct(cell.cast("int").alias("cell"), chunk.cast("int").alias("chunk"),
                                                  F.lit(passing).alias("passing"))
    through = lambda cell, chunks: F.transform(F.filter(F.sequence(F.lit(0), chunks), lambda j: j < chunks),
                                               lambda j: place(cell, j, True))
    places = F.concat(F.array(place(F.col("cell"), own, False)), through(F.col("cell"), own),
                      through(F.col("cell") + 1, F.coalesce("next_chunks", F.lit(0))))
    return (rows.join(F.broadcast(sizes.join(after, ["dims", "block", "cell"], "left")), ["dims", "block", "cell"])
            .withColumn("place", F.explode(places))
            .select("id", "copies", "dims", "packed", "block", "place.cell", "place.chunk", "place.passing"))


class _Chunk:
    """Held vectors of one place, and what the vectors that pass by have in common with them."""

    def __init__(self, rows: pd.DataFrame, least: float):
        self.least, self.dims, self.block = least, int(rows["dims"].iloc[0]), int(rows["block"].iloc[0])
        self.turn, self.starts, self.limits = rotation(self.dims), block_starts(self.dims), block_limits(self.dims, least)
        self.part = slice(self.starts[self.block], self.starts[self.block] + BLOCK_DIMS)
        self.id, self.copies, self.unit = rows["id"].values, rows["copies"].values, _unit(rows["packed"], self.dims)
        self.turned = self.unit @ self.turn
        self.short = self.turned[:, self.part].astype("float32")
        self.links, self.roots = np.zeros(len(rows), "int64"), np.arange(len(rows))
        for start in range(0, len(rows), PASSING_ROWS):
            some = slice(start, start + PASSING_ROWS)
            held, other = self._pairs(self.unit[some], self.turned[some], start)
            np.add.at(self.links, other, self.copies[held])
            np.add.at(self.links, held, self.copies[other])
            self.roots = join_roots(self.roots, held, other)

    def _pairs(self, unit: np.ndarray, turned: np.ndarray, start: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Positions of linked held and other vectors whose first near block is this one.

        ``start`` is the others' position among the held ones if they are held themselves.
        """
        short = turned[:, self.part].astype("float32")
        apart = (short ** 2).sum(1)[:, None] + (self.short ** 2).sum(1)[None, :] - 2 * (short @ self.short.T)
        other, held = np.nonzero(apart <= np.float32(self.limits[self.block] + 1e-5))
        if start is not None:
            held, other = held[held < other + start], other[held < other + start]
        found = [(held[:0], other[:0])]
        for at in range(0, len(held), 50_000):
            i, j = held[at:at + 50_000], other[at:at + 50_000]
            near = np.einsum("ij,ij->i", self.unit[i], unit[j]) >= self.least
            i, j = i[near], j[near]
            by_block = np.add.reduceat((self.turned[i] - turned[j]) ** 2, self.starts, axis=1) <= self.limits
            first = by_block.argmax(axis=1) == self.block
            found.append((i[first], j[first]))
        held, other = (np.concatenate(x) for x in zip(*found))
        return held, other + (start or 0)

    def meet(self, rows: pd.DataFrame) -> pd.DataFrame:
        unit = _unit(rows["packed"], self.dims)
        held, other = self._pairs(unit, unit @ self.turn, None)
        np.add.at(self.links, held, rows["copies"].values[other])
        links, first = np.zeros(len(rows), "int64"), np.full(len(rows), len(self.id))
        np.add.at(links, other, self.copies[held])
        np.minimum.at(first, other, held)
        self.roots = join_roots(self.roots, held, first[other])
        seen = links > 0
        return pd.DataFrame({"id": rows["id"].values[seen], "links": links[seen], "near": self.id[first[seen]]})

    def own(self) -> pd.DataFrame:
        seen = (self.links > 0) | (self.roots != np.arange(len(self.id)))
        return pd.DataFrame({"id": self.id[seen], "links": self.links[seen], "near": self.id[self.roots[seen]]})


def _linked(meetings: DataFrame, least: float) -> DataFrame:
    """``id, links, near``: parts of a vector's number of links, and a vector connected with it."""
    place = ["dims", "block", "cell", "chunk"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, waiting, chunk = None, [], None
        for batch in batches:
            for key, rows in batch.groupby(place):
                if key != at:
                    if waiting:
                        chunk = _Chunk(pd.concat(waiting), least)
                    if chunk:
                        yield chunk.own()
                    at, waiting, chunk = key, [], None
                held, passing = rows[~rows["passing"]], rows[rows["passing"]]
                if len(held):
                    waiting.append(held)
                if len(passing) and waiting:
                    chunk, waiting = _Chunk(pd.concat(waiting), least), []
                for start in range(0, len(passing) if chunk else 0, PASSING_ROWS):
                    yield chunk.meet(passing.iloc[start:start + PASSING_ROWS])
        if waiting:
            chunk = _Chunk(pd.concat(waiting), least)
        if chunk:
            yield chunk.own()

    return (meetings.repartition(*place).sortWithinPartitions(*place, "passing")
            .mapInPandas(compare, "id long, links long, near long"))


def near_vectors(vectors: DataFrame, least_cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine is ``least_cosine`` or more, and group what is linked.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and ``kept`` (it is that id).
    A vector that is NULL, empty, zero or holds NULL or non-finite numbers links with nothing, and
    vectors of different lengths don't link. Repeated rows are vectors of their own that link with each
    other. A NULL id keeps its row. Other columns are not read; an empty table gives an empty result.

    Equal vectors are merged before the search, so copies cost nothing more.
    """
    packed = cut_lineage(_packed(vectors, id_col, vector_col))
    classes = cut_lineage(packed.where("packed is not null").groupBy("dims", "packed")
                          .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    found = cut_lineage(_linked(_meetings(classes.where("id is not null").select("id", "copies", "dims", "packed"), least_cosine), least_cosine))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b"))).withColumnRenamed("node", "id")
    owners = (classes.join(links, "id", "left").join(groups, "id", "left")
              .select("dims", "packed", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (packed.join(owners, ["dims", "packed"], "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def near_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
