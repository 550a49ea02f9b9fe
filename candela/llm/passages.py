"""Removal of passages that occur more than once in the corpus, down to the word.

Every window of words contains short runs of words; the one with the smallest
hash is its anchor. Equal windows have equal anchors, so a stretch of windows
with one anchor only has to be compared with the other stretches of that anchor.
Stretches with an anchor that occurs nowhere else are done. Equal stretches are
counted before they are sent on, and only one of each goes to its shard. A shard
holds whole anchors and is indexed with an FM-index, against which its stretches
are streamed to find the windows that occur again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.fm_index import LONGEST, repeated_windows
from candela.llm.text import stored, words

ANCHOR_WORDS = 8
SHARD_WORDS = 1_000_000
RANGES = "array<struct<start:int,end:int>>"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:])
        done += step
    return out


def stretches(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first word, number of words and occurrences of the anchor for each stretch of one document.

    ``hashes`` are its words' hashes, at least ``window`` of them.
    """
    runs = np.zeros(len(hashes) - ANCHOR_WORDS + 1, np.uint64)
    for k in range(ANCHOR_WORDS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(runs)]
    runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    runs ^= runs >> np.uint64(32)
    anchors = _smallest(runs, window - ANCHOR_WORDS + 1)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    count = np.diff(np.append(first, len(anchors)))
    spans = count + window - ANCHOR_WORDS
    ends = np.cumsum(spans)
    places = np.arange(ends[-1]) + np.repeat(first - ends + spans, spans)
    times = np.add.reduceat((runs[places] == np.repeat(anchors[first], spans)).astype(np.int32), ends - spans)
    return anchors[first], first, count + window - 1, times


def _hashes(array: pa.ListArray) -> Iterator[np.ndarray]:
    values, offsets = array.values.to_numpy(zero_copy_only=False).view(np.uint64), array.offsets.to_numpy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield values[start:end]


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types.values())], list(types))


def repeated_ranges(docs: DataFrame, window: int) -> DataFrame:
    """``key, ranges``: the word ranges of each document that are covered by a repeated window.

    ``docs`` has ``key`` and ``text``; more columns may be there. Documents without such a window have no row.
    """

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key, *stretches(h, window)) for key, h in zip(batch.column(0).to_pylist(), _hashes(batch.column(1))) if len(h) >= window]
            if found:
                keys = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
                anchor, start, size, times = (np.concatenate([f[i] for f in found]) for i in range(1, 5))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor.view(np.int64), keys, *(x.astype(np.int32) for x in (start, size, times)))], ["anchor", "key", "start", "size", "times"])

    def cut(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int, bytes]]:
        """Anchor, digest, document, first word and word hashes of each wanted stretch."""
        columns = dict(zip(batch.schema.names, batch.columns))
        for key, h, wanted in zip(columns["key"].to_pylist(), _hashes(columns["words"]), columns["wanted"].to_pylist()):
            for s in wanted:
                codes = h[s["start"] : s["start"] + s["size"]].tobytes()
                yield s["anchor"], xxhash.xxh64_intdigest(codes) - (1 << 63), key, s["start"], codes

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([x[:4] for x in cut(batch)], {"anchor": pa.int64(), "stretch": pa.int64(), "key": pa.int64(), "start": pa.int32()})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each different stretch once, with its copies among the rows of the task so far."""
        types = {"anchor": pa.int64(), "stretch": pa.int64(), "codes": pa.binary(), "copies": pa.int64()}
        copies: dict[tuple[int, int], int] = {}
        texts: dict[tuple[int, int], bytes] = {}
        n_words = 0
        for batch in batches:
            for anchor, stretch, _, _, codes in cut(batch):
                if (anchor, stretch) not in copies:
                    texts[anchor, stretch] = codes
                    n_words += len(codes) // 8
                copies[anchor, stretch] = copies.get((anchor, stretch), 0) + 1
            if n_words > 4 * SHARD_WORDS:
                yield _batch([(*k, texts[k], n) for k, n in copies.items()], types)
                copies, texts, n_words = {}, {}, 0
        yield _batch([(*k, texts[k], n) for k, n in copies.items()], types)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n_words = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting and row[:2] == waiting[-1][:2]:
                    waiting[-1] = (*row[:3], waiting[-1][3] + row[3])
                    continue
                if n_words >= SHARD_WORDS and row[0] != waiting[-1][0]:
                    yield shard(waiting)
                    waiting, n_words = [], 0
                waiting.append(row)
                n_words += len(row[2]) // 8
        if waiting:
            yield shard(waiting)

    def shard(rows: list[tuple[int, int, bytes, int]]) -> pa.RecordBatch:
        passages = [np.frombuffer(codes, np.uint64) for _, _, codes, _ in rows]
        several = np.array([copies > 1 for *_, copies in rows])
        found = repeated_windows(passages, ~several, window)
        out = []
        for (anchor, stretch, codes, _), copied, again in zip(rows, several.tolist(), found):
            if copied:
                ranges = [(0, len(codes) // 8)]
            else:
                edges = np.flatnonzero(np.diff(again.astype(np.int8), prepend=0, append=0))
                ranges = [(a, b + window - 1) for a, b in edges.reshape(-1, 2).tolist()]
            if ranges:
                out.append((anchor, stretch, [{"start": a, "end": b} for a, b in ranges]))
        ranges = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return _batch(out, {"anchor": pa.int64(), "stretch": pa.int64(), "ranges": ranges})

    hashed = F.transform(words(F.col("text")), lambda w: F.xxhash64(w))
    places = docs.select("key", hashed.alias("words")).mapInArrow(anchored, "anchor long, key long, start int, size int, times int")
    again = places.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor")
    wanted = stored(places.join(again, "anchor").groupBy("key").agg(F.collect_set(F.struct("anchor", "start", "size")).alias("wanted")))
    # All columns of docs are read, so that this join and the caller's can share one shuffle of the texts.
    # Repeated rows have one key. What is gathered by key is gathered as a set, so it doesn't grow with their number.
    passages = docs.join(wanted, "key").select(*docs.columns, hashed.alias("words"), "wanted").drop("text")
    different = passages.mapInArrow(counted, "anchor long, stretch long, codes binary, copies long")
    shards = different.repartition("anchor").sortWithinPartitions("anchor", "stretch")
    found = shards.mapInArrow(searched, f"anchor long, stretch long, ranges {RANGES}")
    held = passages.mapInArrow(placed, "anchor long, stretch long, key long, start int").join(found, ["anchor", "stretch"])
    own = F.transform("ranges", lambda r: F.struct((F.col("start") + r["start"]).alias("start"), (F.col("start") + r["end"]).alias("end")))
    return held.groupBy("key").agg(F.flatten(F.collect_set(own)).alias("ranges"))


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``.

    A word goes if a window of ``window`` consecutive words that covers it starts
    anywhere else in the corpus too, in the same document or another; ``kept``
    holds the remaining words, joined by one space. All copies of a passage go,
    the first included. Repeated rows count as separate documents. A null text
    has no words.
    """
    if not ANCHOR_WORDS <= window <= LONGEST:
        raise ValueError(f"the window must have {ANCHOR_WORDS} to {LONGEST} words")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("key"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, texts = [], []
            for text, ranges in zip(batch.column(1), batch.column(2).to_pylist()):
                tokens = text.as_buffer().to_pybytes().split()
                keep = np.ones(len(tokens), bool)
                for r in ranges or ():
                    keep[r["start"] : r["end"]] = False
                left = [tokens[i] for i in np.flatnonzero(keep).tolist()] if not keep.all() else tokens
                counts.append((len(tokens), len(tokens) - len(left)))
                texts.append(b" ".join(left))
            n_words, n_removed = (pa.array(x, pa.int64()) for x in (zip(*counts) if counts else ((), ())))
            yield pa.RecordBatch.from_arrays([batch.column(0), n_words, n_removed, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    ranges = repeated_ranges(rows, window)
    found = rows.join(ranges, "key", "left").select("doc_id", "text", "ranges")
    return found.mapInArrow(kept, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept string")
