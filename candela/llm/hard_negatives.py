"""Hard negatives for training a retriever: rows of other labels that score nearly as high as the positives of an anchor.

Anchors are scored against all rows in blocks, so no task holds more than two
blocks. A block passes on only what can be among the first of its kind. The
scored pairs are then dealt out by anchor and sorted by (anchor, descending
score, id); a task reads them as a stream, opens a window at each positive and
fills the open windows with the negatives that follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candela.llm.text import written

BLOCK_ROWS = 16_384
SCORES_AT_ONCE = 4_000_000


def _firsts(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Of pairs given by row, score and id, the places of the first ``most`` of each row: high scores first, then small ids."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    place = np.arange(len(rows)) - np.repeat(starts, np.diff(np.append(starts, len(rows))))
    return order[place < most]


class Block:
    """Rows and anchors whose scores are worked out together."""

    def __init__(self, anchors: pa.Table, rows: pa.Table):
        self.anchors, self.rows = (t["id"].to_numpy() for t in (anchors, rows))
        labels = np.unique(np.concatenate([t["label"].to_numpy() for t in (anchors, rows)]), return_inverse=True)[1]
        self.anchor_labels, self.row_labels = np.split(labels, [len(anchors)])
        self.a, self.b = (t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1).astype(np.float64) for t in (anchors, rows))

    def slices(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Some anchors, their scores with all rows, and which of these have the same label."""
        step = max(1, SCORES_AT_ONCE // len(self.rows))
        for start in range(0, len(self.anchors), step):
            part = slice(start, start + step)
            yield part, self.a[part] @ self.b.T, self.anchor_labels[part, None] == self.row_labels

    def positives(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Anchor, id and score of the rows that can be among the first ``most`` with the anchor's label."""
        for part, scores, same in self.slices():
            a, b = np.nonzero(same & (self.anchors[part, None] != self.rows))
            first = _firsts(a, scores[a, b], self.rows[b], most)
            yield self.anchors[part][a[first]], self.rows[b[first]], scores[a[first], b[first]]

    def negatives(self, windows: np.ndarray, most: int, lowest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The same for rows of other labels that can be among the first ``most`` of a window.

        ``windows`` has the scores of each anchor's positives, NaN where there are fewer.
        """
        for part, scores, same in self.slices():
            highest, least = np.nanmax(windows[part], axis=1), np.nanmin(windows[part], axis=1)
            a, b = np.nonzero(~same & (scores <= highest[:, None]) & (100 * scores >= lowest * least[:, None]))
            found, ids, keep = scores[a, b], self.rows[b], np.zeros(len(a), bool)
            for top in windows[part].T:
                inside = np.flatnonzero((found <= top[a]) & (100 * found >= lowest * top[a]))
                keep[inside[_firsts(a[inside], found[inside], ids[inside], most)]] = True
            yield self.anchors[part][a[keep]], ids[keep], found[keep]


def _scored(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, pairs: Callable[[pa.Table, pa.Table], Iterator[tuple]]) -> DataFrame:
    """``anchor, id, score`` of the pairs that ``pairs`` keeps of each block of anchors and block of rows."""
    spread = rows.sparkSession.sparkContext.defaultParallelism
    across, down = max(n_rows // BLOCK_ROWS + 1, min(spread, n_rows // 256 + 1)), n_anchors // BLOCK_ROWS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    number = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = anchors.select("*", number(down).alias("down"), every(across).alias("across"))
    right = rows.select("*", number(across).alias("across"), every(down).alias("down"))

    def scored(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = list(pairs(anchors, rows)) if len(anchors) and len(rows) else []
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0)] * 3
        return pa.table({name: x.astype(np.int64) for name, x in zip(("anchor", "id", "score"), columns)})

    return left.groupBy("down", "across").cogroup(right.groupBy("down", "across")).applyInArrow(scored, "anchor long, id long, score long")


def _opened(batches: Iterator[pa.RecordBatch], positives: int, negatives: int, lowest: int) -> Iterator[pa.RecordBatch]:
    """The negatives of each positive, from pairs in order of anchor, descending score and id."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    current, opened, windows = None, 0, []
    for batch in batches:
        out = []
        for anchor, id_, score, negative in zip(*(batch.column(c).to_pylist() for c in ("anchor", "id", "score", "negative"))):
            if anchor != current:
                current, opened, windows = anchor, 0, []
            if not negative:
                if opened < positives:
                    windows.append([id_, score, 0])
                opened += 1
                continue
            # Scores only fall from here on: a window that is full or too high is done.
            windows = [w for w in windows if w[2] < negatives and lowest * w[1] <= 100 * score]
            for window in windows:
                window[2] += 1
                out.append((anchor, window[0], window[2], id_, window[1], score))
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, types)], names)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest: int = 80, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for vectors of whole numbers.

    An anchor's positives are the ``positives`` rows with its label and the highest
    inner products, ties by the smaller id. For each of them, the first ``negatives``
    rows of other labels are returned that score at most as high, and at least
    ``lowest`` percent as high. Rows without id or label take no part. Of rows that
    share an id, the one with the smallest label, then vector, counts. The vector
    with the smallest id sets the length; others take no part.
    """
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = named.dropna(subset=["id", "label"]).groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    rows = written(rows)
    n_rows, n_anchors, size = rows.agg(F.count("id"), F.count_if("anchor"), F.min_by(F.size("vector"), "id")).first()
    rows = rows.where(F.size("vector") == F.lit(size))
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")

    found = _scored(anchors, rows, n_anchors, n_rows, lambda a, b: Block(a, b).positives(positives))
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    found = written(found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place"))
    windows = found.groupBy("anchor").agg(F.collect_list("score").alias("windows"))
    anchors = written(anchors.join(windows, F.col("id") == F.col("anchor")).drop("anchor"))

    def near(a: pa.Table, b: pa.Table) -> Iterator[tuple]:
        scores = np.array([x + [np.nan] * (positives - len(x)) for x in a["windows"].to_pylist()], float)
        return Block(a, b).negatives(scores, negatives, lowest)

    pairs = found.withColumn("negative", F.lit(False)).union(_scored(anchors, rows, n_anchors, n_rows, near).withColumn("negative", F.lit(True)))
    # At equal scores a positive comes first: its window takes negatives that score as high.
    pairs = pairs.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return pairs.mapInArrow(lambda batches: _opened(batches, positives, negatives, lowest), schema)
