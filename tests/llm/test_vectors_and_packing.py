"""Hard negatives, vector codes and packing against plain versions, on rows made up for the test that include odd ones."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candela.llm.hard_negatives import hard_negatives
from candela.llm.packing import CAPACITY, SMALLEST_GAP, WordEncoder, fill_gaps, pack_documents, pack_lengths
from candela.llm.vector_codes import Codebook, encode_vectors, fit_codebooks, with_label_error
from candela.llm.vectors import whole_vectors

VECTORS = "label int, vec_id long, embedding array<float>, extra string"
ODD = [(1, 5000, None, "x"), (1, 5001, [float("nan")] + [0.5] * 15, "x"), (2, 5002, [None] + [0.5] * 15, "x"), (2, 5003, [float("inf")] * 16, "x"), (0, 5004, [], "x"), (0, 5005, [1e9] * 16, "x")]


def vectors(seed, n=600, copies=150):
    pick = np.random.default_rng(seed)
    found = pick.normal(0, 0.3, (n, 16)) + pick.normal(0, 0.6, (8, 16))[pick.integers(0, 8, n)]
    found[n - copies :] = found[n - copies]
    return [(None if i % 97 == 5 else int(pick.integers(0, 5)), i, [float(x) for x in np.float32(v)], None) for i, v in enumerate(found)]


def whole(rows):
    return np.floor(np.array([r[2] for r in rows]) * 256).astype(int)


def test_hard_negatives(spark):
    rows = vectors(1)
    frame = spark.createDataFrame(rows + ODD, VECTORS).repartition(5)
    named = [r for r in rows if r[0] is not None]
    labels, ids, m = np.array([r[0] for r in named]), np.array([r[1] for r in named]), whole(named)
    expected = []
    for a in np.flatnonzero(ids % 20 == 0):
        scores = m @ m[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            near = [j for j in order if labels[j] != labels[a] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]][:5]
            expected += [(ids[a], ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(near, 1)]
    got = hard_negatives(whole_vectors(frame, "embedding"), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(expected) and expected
    assert hard_negatives(whole_vectors(frame.limit(0), "embedding"), F.lit(True)).count() == 0


def test_repeated_ids_count_once(spark):
    rows = [(1, 0, [1.0, 0.0], "a"), (1, 0, [1.0, 0.0], "b"), (1, 2, [0.9, 0.0], "a"), (1, 2, [0.9, 0.0], "a"), (2, 3, [0.8, 0.0], "a"), (None, 4, [0.8, 0.0], "a"), (2, None, [0.8, 0.0], "a")]
    got = hard_negatives(whole_vectors(spark.createDataFrame(rows, VECTORS), "embedding"), F.col("vec_id") == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 2, 1, 3, 256 * 230, 256 * 204)]


def test_slices_find_the_nearest_entry():
    pick = np.random.default_rng(5)
    for spread, n in ((3, 64), (200, 64), (10**6, 17), (50, 1)):
        entries = pick.integers(-spread, spread, (n, 4))
        parts = np.concatenate([pick.integers(-2 * spread, 2 * spread, (2000, 4)), entries])
        squares = ((parts[:, None] - entries) ** 2).sum(axis=2)
        entry, square = Codebook(entries).nearest(parts)
        assert (entry == squares.argmin(axis=1)).all() and (square == squares.min(axis=1)).all()


def test_vector_codes(spark):
    rows = vectors(2)
    frame = whole_vectors(spark.createDataFrame(rows + ODD, VECTORS).repartition(5), "embedding")
    m = whole(rows).reshape(len(rows), 4, 4)
    books = m[:64].transpose(1, 0, 2).copy()
    for _ in range(2):
        codes = ((m[:, :, None] - books) ** 2).sum(axis=3).argmin(axis=2)
        for part, entry in np.ndindex(4, 64):
            if (own := codes[:, part] == entry).any():
                books[part, entry] = m[own, part].sum(axis=0) // own.sum()
    squares = ((m[:, :, None] - books) ** 2).sum(axis=3)
    errors = squares.min(axis=2).sum(axis=1)
    totals = Counter()
    for row, error in zip(rows, errors.tolist()):
        totals[row[0]] += error
    codebooks = fit_codebooks(frame, parts=4)
    assert (codebooks.entries == books).all()
    got = with_label_error(encode_vectors(frame, codebooks)).collect()
    assert {(r.vec_id, bytes(r.code), r.error, r.label_error, r.extra) for r in got} == {
        (r[1], bytes(code.tolist()), int(e), totals[r[0]], None) for r, code, e in zip(rows, squares.argmin(axis=2), errors)
    }
    assert ((codebooks.decode(squares.argmin(axis=2)) - m.reshape(len(m), -1)) ** 2).sum() == errors.sum()
    assert fit_codebooks(frame.limit(0)) is None


@pytest.mark.parametrize("seed", range(12))
def test_packs_hold_every_token_once(seed):
    pick = np.random.default_rng(seed)
    lengths = np.minimum(pick.geometric(10.0 ** -pick.uniform(0.5, 3.2), 3000), CAPACITY)
    lengths[: 1000 * (seed % 3)] = pick.integers(1, CAPACITY)
    histogram = {int(k): int(n) for k, n in zip(*np.unique(lengths, return_counts=True))}
    packs = fill_gaps(pack_lengths(histogram))
    tokens = Counter()
    for pack in packs:
        assert pack.filled == sum(part.size for part in pack.parts) <= CAPACITY
        assert pack.filled > CAPACITY - SMALLEST_GAP or pack.filled.bit_count() == 1
        for part in pack.parts:
            for rank in range(part.rank, part.rank + pack.count):
                tokens.update({(part.length, rank): part.size})
    assert tokens == Counter({(length, rank): length for length, n in histogram.items() for rank in range(n)})


def test_packed_documents(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        model = file.read()
    tokenizer = Tokenizer.from_buffer(model)
    texts = [None, "", "  \n", "It's ÉTÉ  été ΟΔΟΣ, 42 times 🙂!", "word " * 9000, *["ab cd " * 600] * 90, *[f"text {i} " * (i % 50) for i in range(200)]]
    rows = [(i, t, 7, "clash") for i, t in enumerate(texts)] + [(3, texts[3], 7, "clash")] * 2 + [(8, texts[8], 7, "clash"), (None, "no id", 7, "clash")]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int, key string").repartition(4)).toPandas()

    expected = Counter()
    for i, text, *_ in rows:
        expected[i] += len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    assert got.groupby("doc_id", dropna=False)["length"].sum().sort_index().tolist() == [n for _, n in sorted(expected.items(), key=lambda x: (x[0] is None, x[0]))]
    for piece in got[got["doc_id"].notna()].itertuples():
        ids = tokenizer.encode(texts[int(piece.doc_id)] or "", add_special_tokens=False).ids + [1]
        assert piece.doc_tokens == len(ids) and piece.length > 0
        assert piece.ids_crc32 == zlib.crc32(np.array(ids[piece.start : piece.start + piece.length], "<u4").tobytes())
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
        assert (filled := sequence["length"].sum()) <= CAPACITY and (filled > CAPACITY - SMALLEST_GAP or int(filled).bit_count() == 1)
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_are_encoded_in_stretches(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        encoder = WordEncoder(file.read())
    text = "some words, then  more words\n" * 40
    whole_text = encoder.encode(text)
    monkeypatch.setattr("candela.llm.packing.LONGEST_STRETCH", 17)
    assert encoder.encode(text) == whole_text


def test_words_equal_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        model = file.read()
    tokenizer, encoder = Tokenizer.from_buffer(model), WordEncoder(model)
    tokenizer.encode_special_tokens = True
    pick = np.random.default_rng(3)
    latin = [chr(c) for c in range(1, 0x250)]
    texts = ["".join(pick.choice(latin, 30)) for _ in range(3000)] + [c + "a " + c + " a" + c for c in latin]
    texts += ["we'll WE'LL don''t x's's", "e\u0301 \u0301e ΣΑΣ Σ", "<|endoftext|> a<|startoftext|>b", "𝒳 漢字 १२३ \u2028 \x85 \xa0x"]
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == [*ids, 1], text
