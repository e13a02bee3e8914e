"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook, found in a tree."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import broadcast_if_small
from ..session import cut_lineage

SPLITS = 12           # split points of a node of the tree
AT_ONCE = 8192        # vectors coded together
LARGEST = 1 << 27     # components beyond this size would overflow a sum of squares
EXACT = 1 << 21       # components up to this size have exact products in double precision
ROUNDING = 1e-12      # relative error allowed for in distances, far above that of a square root


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points (rows) to all entries (columns), as integers."""
    if max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) <= EXACT:
        a, b = points.astype("float64"), entries.astype("float64")
        return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype("int64")
    return sum((points[:, i, None] - entries[:, i]) ** 2 for i in range(points.shape[1]))


class NearestEntry:
    """A geometric near-neighbour access tree over the entries of a codebook.

    A node holds a few entries as split points, and every other entry belongs to the nearest of them. For each
    split point and each child, the node keeps the range of distances from the one to the entries of the
    other. By the triangle inequality a child can be left out when, seen from any split point, its range
    lies farther from the searched point than the best entry found so far.
    """

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        self.numbers = np.arange(len(entries)) if numbers is None else numbers
        chosen, apart = [0], squared_distances(entries, entries[:1])
        while len(chosen) < min(SPLITS, len(entries)):  # each split point lies far from those before it
            nearest = apart.min(axis=1)
            nearest[chosen] = -1
            chosen.append(int(nearest.argmax()))
            apart = np.hstack([apart, squared_distances(entries, entries[chosen[-1:]])])
        self.splits, self.split_numbers = entries[chosen], self.numbers[chosen]
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        owner, far = apart[rest].argmin(axis=1), np.sqrt(apart[rest].astype("float64"))
        self.children = []
        for child in range(len(chosen)):
            members = owner == child
            if members.any():
                self.children.append((far[members].min(axis=0), far[members].max(axis=0),
                                      NearestEntry(entries[rest[members]], self.numbers[rest[members]])))

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each point, the lowest if several are as near, and its squared distance."""
        number, squared = np.full(len(points), len(self.numbers)), np.full(len(points), np.iinfo("int64").max)
        self._search(points, np.arange(len(points)), number, squared)
        return number, squared

    def _search(self, points: np.ndarray, rows: np.ndarray, number: np.ndarray, squared: np.ndarray) -> None:
        to_splits = squared_distances(points[rows], self.splits)
        for split, found in zip(self.split_numbers, to_splits.T):
            best = squared[rows]
            nearer = (found < best) | (found == best) & (split < number[rows])
            squared[rows[nearer]], number[rows[nearer]] = found[nearer], split
        far = np.sqrt(to_splits.astype("float64"))
        for low, high, child in self.children:
            # an entry as near as the best one may have a lower number, so only farther children are left out
            gap = np.maximum(low - far, far - high) - ROUNDING * (far + high)
            reached = gap.max(axis=1) <= np.sqrt(squared[rows].astype("float64")) * (1 + ROUNDING)
            if reached.any():
                child._search(points, rows[reached], number, squared)


def _whole_numbers(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Vectors with finite components, as integers ``floor(scale * x)`` in a binary column."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            with np.errstate(over="ignore"):
                rows = [np.floor(np.asarray(x, "float64") * scale) for x in batch.pop("vector")]
            fits = np.array([bool((np.abs(x) <= LARGEST).all()) for x in rows], bool)
            yield batch[fits].assign(dims=[len(x) for x, ok in zip(rows, fits) if ok],
                                     packed=[x.astype("<i4").tobytes() for x, ok in zip(rows, fits) if ok])

    vector = F.col(vector_col).cast("array<double>")
    whole = (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.select(F.col(id_col).cast("string").alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"))
            .where(whole).mapInPandas(pack, "id string, label string, dims int, packed binary")
            .withColumn("id", F.col("id").cast("long")))


def _parts(packed: pd.Series, parts: int) -> np.ndarray:
    """Vectors as an array by part, vector and position."""
    rows = np.frombuffer(b"".join(packed), "<i4").astype("int64").reshape(len(packed), parts, -1)
    return rows.transpose(1, 0, 2)


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, position) for ``vectors(id, packed)``, by rounds of assigning and averaging.

    They start as the vectors with the smallest ids. Tasks send one sum per entry, and only the codebooks
    themselves reach Spark's driver, whatever the number of vectors.
    """
    first = (vectors.where("id is not null").groupBy("id").agg(F.min("packed").alias("packed"))
             .orderBy("id").limit(entries).toPandas())
    books = _parts(first["packed"], parts).copy()

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees, total, count = [NearestEntry(book) for book in books], np.zeros_like(books), np.zeros(books.shape[:2], "int64")
        for batch in batches:
            for start in range(0, len(batch), AT_ONCE):
                for part, points in enumerate(_parts(batch["packed"].iloc[start:start + AT_ONCE], parts)):
                    number, _ = trees[part].find(points)
                    np.add.at(total[part], number, points)
                    count[part] += np.bincount(number, minlength=books.shape[1])
        part, entry = np.nonzero(count)
        for position in range(books.shape[2]):
            yield pd.DataFrame({"part": part, "entry": entry, "position": position, "total": total[part, entry, position],
                                "n": count[part, entry]})

    for _ in range(rounds):
        means = (vectors.select("packed").mapInPandas(sums, "part int, entry int, position int, total long, n long")
                 .groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas())
        books = books.copy()
        books[means["part"], means["entry"], means["position"]] = means["total"] // means["n"]
    return books


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                 id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Code all vectors by the nearest entries of one codebook per part.

    Returns the codes and the codebooks. Codes are ``vec_id, label, code`` (two hex digits per part for up to
    256 entries) and ``error``, the squared distance between a vector and what its code stands for, in units of
    1 / ``scale``. Results are exact: components are integers, and an entry as near as another gives way to
    the one with the lower number.

    Left out are vectors that are NULL or empty, that hold NULL or non-finite components or ones of more than
    2^27 / ``scale``, that can't be cut into equal parts, or that differ in length from the vector with
    the smallest id. Repeated rows are coded each; a repeated id gives one first entry, the least of
    its vectors. A vector with a NULL id is coded, but is no first entry. With no vector that has
    an id there are no codebooks and no codes. Other columns are not read.
    """
    whole = cut_lineage(_whole_numbers(vectors, scale, id_col, vector_col, label_col).where(F.col("dims") % parts == 0))
    first = whole.where("id is not null").agg(F.min_by("dims", F.struct("id", "packed"))).first()[0]
    usable = whole.where(F.col("dims") == F.lit(first))
    books = fit_codebooks(usable, parts, entries, rounds) if first else np.zeros((parts, 0, 0), "int64")
    digits = max(2, len(f"{entries - 1:x}"))

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = [NearestEntry(book) for book in books]
        for batch in batches:
            for start in range(0, len(batch), AT_ONCE):
                some = batch.iloc[start:start + AT_ONCE]
                number, squared = zip(*(tree.find(points) for tree, points in zip(trees, _parts(some.pop("packed"), parts))))
                yield some.assign(code=["".join(f"{x:0{digits}x}" for x in row) for row in np.array(number).T.tolist()],
                                  error=sum(squared))

    codes = (usable.select(F.col("id").cast("string").alias("vec_id"), "label", "packed")
             .mapInPandas(code, "vec_id string, label string, code string, error long"))
    return codes.withColumn("vec_id", F.col("vec_id").cast("long")), books


def vector_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors by vector and label, and a digest of the codebooks."""
    codes, books = vector_codes(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    codes = cut_lineage(codes)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (codes.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
