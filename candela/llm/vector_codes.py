"""Compression of vectors to one byte per part, with codebooks of up to 64 entries learned from all rows.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position. To find it, the coordinates of the
entries are sorted in every dimension, and each place in that order carries a
64-bit mask of the entries before it. A range of coordinates is then the
difference of two masks, and the entries inside a box are the intersection of one
such slice for each dimension. Only these entries are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.text import written

MOST_ENTRIES = 64  # one bit each
ROWS_AT_ONCE = 4096


class Codebook:
    """The entries for one part position, a row each, with their slices."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.take_along_axis(entries, order, axis=0)
        self.before = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        self.before[1:] = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
        # Half of the entries have another one at this distance or nearer: a first guess at how near a part is.
        squares = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        nearest = np.sort(squares, axis=1)[:, min(1, len(entries) - 1)]
        self.radius = int(np.median(nearest) ** 0.5) + 1

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each part, the mask of the entries that differ by at most ``radius`` in every dimension."""
        masks = np.full(len(parts), ~np.uint64(0))
        for d in range(parts.shape[1]):
            low = np.searchsorted(self.coordinates[:, d], parts[:, d] - radius, side="left")
            high = np.searchsorted(self.coordinates[:, d], parts[:, d] + radius, side="right")
            masks &= self.before[high, d] ^ self.before[low, d]
        return masks

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest entry to each part, the lowest if several are, and the squared distance."""
        best = np.full(len(parts), np.iinfo(np.int64).max)
        entry = np.zeros(len(parts), np.int64)
        radius = np.full(len(parts), self.radius)
        open_ = np.arange(len(parts))
        while len(open_):
            masks, rows = self.within(parts[open_], radius[open_]), open_
            best[open_] = np.iinfo(np.int64).max
            while len(rows := rows[masks != 0]):
                masks = masks[masks != 0]
                candidate = np.bitwise_count((masks & -masks) - np.uint64(1)).astype(np.int64)
                square = ((parts[rows] - self.entries[candidate]) ** 2).sum(axis=1)
                nearer = square < best[rows]
                best[rows[nearer]], entry[rows[nearer]] = square[nearer], candidate[nearer]
                masks &= masks - np.uint64(1)
            # An entry no farther than the radius is the nearest; one beyond it shows how far to look.
            found = best[open_] < np.iinfo(np.int64).max
            farther = open_[~found | (best[open_] > radius[open_] ** 2)]
            known = best[farther] < np.iinfo(np.int64).max
            radius[farther] = np.where(known, np.sqrt(np.where(known, best[farther], 0)).astype(np.int64) + 1, radius[farther] * 2)
            open_ = farther
        return entry, best


class Codebooks:
    """A codebook for each part position; ``entries`` has the axes part, entry and position within the part."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.books = [Codebook(book) for book in entries]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry numbers of each vector, a column for each part, and their squared distances."""
        width = self.entries.shape[2]
        found = [book.nearest(vectors[:, i * width : (i + 1) * width]) for i, book in enumerate(self.books)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that entry numbers stand for."""
        return self.entries[np.arange(len(self.entries)), codes].reshape(len(codes), -1)


def _matrices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """``batch`` in slices with their vectors as the rows of a matrix."""
    for start in range(0, len(batch), ROWS_AT_ONCE):
        rows = batch.slice(start, ROWS_AT_ONCE)
        yield rows, rows.column(rows.schema.get_field_index(column)).flatten().to_numpy().reshape(-1, size)


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id", vector_col: str = "embedding") -> Codebooks | None:
    """Codebooks for vectors of whole numbers, learned from all rows; None if there are no vectors.

    They start as the parts of the vectors with the smallest ids. In each round every
    part goes to its nearest entry, and each entry becomes the mean of its parts,
    rounded down; an entry without parts stays. The vector with the smallest id sets
    the length; vectors of other lengths take no part.
    """
    if not 1 <= entries <= MOST_ENTRIES:
        raise ValueError(f"a codebook has 1 to {MOST_ENTRIES} entries")
    first = vectors.select(vector_col, id_col).orderBy(id_col, vector_col).limit(1).collect()
    if not first:
        return None
    size = len(first[0][0])
    if size % parts:
        raise ValueError(f"vectors of length {size} can't be cut into {parts} equal parts")
    rows = vectors.where(F.size(vector_col) == size).select(vector_col, id_col)
    start = np.array([row[0] for row in rows.orderBy(id_col, vector_col).limit(entries).collect()])
    width = size // parts
    books = np.stack(np.split(start, parts, axis=1))
    sums = [f"sum{i}" for i in range(width)]
    names = ["part", "entry", "n", *sums]

    for _ in range(rounds):
        codebooks = Codebooks(books)

        def added(batches: Iterator[pa.RecordBatch], codebooks: Codebooks = codebooks) -> Iterator[pa.RecordBatch]:
            """The number and the sum of the parts of each entry."""
            n, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for batch in batches:
                for _, matrix in _matrices(batch, vector_col, size):
                    codes = codebooks.encode(matrix)[0]
                    for part in range(parts):
                        np.add.at(n[part], codes[:, part], 1)
                        np.add.at(total[part], codes[:, part], matrix[:, part * width : (part + 1) * width])
            part, entry = np.nonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, n[part, entry], *total[part, entry].T)], names)

        means = rows.select(vector_col).mapInArrow(added, ", ".join(f"{c} long" for c in names)).groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in names[2:]))
        books = books.copy()
        for part, entry, n, *total in means.collect():  # one row for each entry
            books[part, entry] = [x // n for x in total]
    return Codebooks(books)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with ``code`` (binary, a byte for each part) and ``error``, the squared distance to what the code stands for, in place of the vector.

    Vectors of another length than the codebooks' are left out.
    """
    others = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    parts, _, width = codebooks.entries.shape

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in _matrices(batch, vector_col, parts * width):
                codes, squares = codebooks.encode(matrix)
                code = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], code, pa.array(squares.sum(axis=1))], [*others, "code", "error"])

    fields = [f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in others]
    rows = vectors.where(F.size(vector_col) == parts * width).select(*others, vector_col)
    return rows.mapInArrow(coded, ", ".join([*fields, "code binary", "error long"]))


def with_label_error(codes: DataFrame, label_col: str = "label") -> DataFrame:
    """``codes`` with ``label_error``, the sum of ``error`` over all rows with an equal label; null labels count as equal."""
    codes = written(codes)
    totals = codes.groupBy(F.col(label_col).alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.drop("label_error").join(totals, F.col(label_col).eqNullSafe(F.col("_label"))).drop("_label")
