"""Operators on whole documents against plain versions, on rows made up for the test that include odd ones."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from candela.llm import bpe, fm_index, passages, pseudonyms, quality, simhash
from candela.llm.components import connected_components
from candela.llm.decontamination import contaminated, run_hashes
from candela.llm.toxicity import FuzzyTrie, fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, words string, bits string, kept int, part int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["th", "er", "on", "é", "Ra", "st"]) for _ in range(2 + pick.randrange(3))) + str(pick.randrange(vocabulary)) for _ in range(n))


def corpus():
    base = prose(1, 300)
    shared = prose(2, 50)
    texts = [
        None, "", " \t\n", "a", "a b", base, base, base.replace("th", "TH", 1), base + " end", prose(3, 20) + " " + shared + " " + prose(4, 20), shared,
        "x " * 120, "line one\nline one\n\nline two\n" * 9, "# * $ %  & | <a>\x85b " * 20, prose(5, 9000), "🙂 ß x " + prose(6, 60),
    ]
    return list(enumerate(texts, 10)) + [(10 + 5, base)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, random.Random(i).choice(["en", "fr", None, "xx"]), "w", None, 1, 2) for i, t in corpus()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_base_counts(docs):
    expected = []
    for i, text in corpus():
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), failed))
    got = quality.judge_quality(docs)
    assert rows_of(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == sorted(expected, key=repr)
    assert got.where("base_failed AND kept OR kept IS NULL").count() == 0


def test_distance_rejects_what_is_unlike_its_language(spark):
    texts = [(i, " ".join(random.Random(i).choices(["the", "of", "river", "and", "house", "to", "green"], k=200)), "en") for i in range(40)]
    odd = [(90, " ".join(f"w{i}{'%$|#' * 3}" for i in range(200)), "en")]
    got = quality.judge_quality(spark.createDataFrame(texts + odd, "doc_id long, text string, lang string"), max_repeat_percent=100)
    assert [r.doc_id for r in got.where("NOT kept").collect()] == [90]


def test_long_texts_without_common_words_go(spark):
    """A menu made up for the test has the letters of its language but none of its function words."""
    texts = [(i, " ".join(random.Random(i).choices(["the", "of", "river", "and", "house", "green", "stone", "walks"], k=60 + i)), "en") for i in range(40)]
    menu = [(90, " ".join(random.Random(90).choices(["river", "house", "green", "stone", "walks"], k=900)), "en")]
    other = [(91, menu[0][1], "xx")]
    got = quality.judge_quality(spark.createDataFrame(texts + menu + other, "doc_id long, text string, lang string"), max_repeat_percent=100)
    assert [r.doc_id for r in got.where("NOT kept").collect()] == [90]


def test_fingerprints_and_groups(docs):
    def fingerprint(text):
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    bits = [(i, fingerprint(t)) for i, t in corpus()]
    group = {i: i for i, _ in bits}
    for _ in bits:
        for (i, a), (j, b) in itertools.product(bits, bits):
            if (a ^ b).bit_count() <= 2:
                group[i] = group[j] = min(group[i], group[j])
    assert rows_of(simhash.near_duplicates(docs), "doc_id", "fingerprint", "component_id") == sorted([(i, f"{b:016x}", group[i]) for i, b in bits], key=repr)


@pytest.mark.parametrize("spread", [3, 9, 64])
def test_links_within_two_bits(spark, spread):
    """Chains and dense groups of fingerprints, some above the size that is compared pair by pair."""
    pick = np.random.default_rng(spread)
    centre = pick.integers(0, 2**63, 3, dtype=np.uint64)
    bits = np.unique([int(c) ^ sum(1 << int(b) for b in set(pick.integers(0, spread, 4))) for c in centre for _ in range(300)]).astype(np.uint64)
    near = [(i, j) for i, j in itertools.combinations(range(len(bits)), 2) if int(bits[i] ^ bits[j]).bit_count() <= 2]
    expected = simhash._roots(len(bits), *np.array(near, np.int64).reshape(-1, 2).T)
    table = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long")
    found = {r.node: r.component for r in connected_components(simhash.near_links(table)).collect()}
    got = [found.get(b, b) for b in bits.view(np.int64).tolist()]
    assert len(set(zip(expected.tolist(), got))) == len(set(expected.tolist())) == len(set(got))


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 49), (7, 7)], "u long, v long")
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(i, 0) for i in range(41)} | {(49, 49), (50, 49)}
    assert connected_components(edges.limit(0)).count() == 0


def test_encoding_equals_the_reference_encoder(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(bpe.read_ranks(path))}
    encode = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    got = {(r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in bpe.encode_documents(docs, path).collect()}
    assert got == {(i, tuple(encode(t or "")), (t or "").encode()) for i, t in corpus()}


def test_overlapping_merges(docs):
    coder = bpe.MergeReplay(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    for text in ["a" * n for n in range(1, 40)] + ["aaab" * 9, "\n" * 17 + "x", "    y"]:
        assert coder.decode(coder.encode([text])[0]) == text.encode()


def test_repeated_passages_go(docs):
    window = 35
    words = [(i, WORD.findall(t or "")) for i, t in corpus()]
    seen = Counter(tuple(w[i : i + window]) for _, w in words for i in range(len(w) - window + 1))
    expected = []
    for i, w in words:
        gone = {at + k for at in range(len(w) - window + 1) if seen[tuple(w[at : at + window])] > 1 for k in range(window)}
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert rows_of(passages.remove_repeated_passages(docs), "doc_id", "n_words", "n_removed", "kept") == sorted(expected, key=repr)


def test_many_repeated_rows(spark):
    """Copies with and without ids of their own, and a document that shares a passage with them."""
    text, part = prose(20, 300), " ".join(prose(20, 300).split()[100:140])
    rows = [(1, text)] * 1500 + [(None, text)] * 500 + [(i, text) for i in range(2, 500)] + [(900, prose(21, 30) + " " + part)]
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(6))
    assert [tuple(r) for r in got.groupBy("n_words", "n_removed").count().orderBy("n_words").collect()] == [(70, 40, 1), (300, 300, 2498)]


def test_index_counts_windows():
    pick = np.random.default_rng(4)
    texts = [pick.integers(0, 3, pick.integers(12, 40)).astype(np.uint64) for _ in range(200)] + [np.full(60, 7, np.uint64)]
    seen = Counter(tuple(t[i : i + 12]) for t in texts for i in range(len(t) - 11))
    for text, found in zip(texts, fm_index.repeated_windows(texts, np.ones(len(texts), bool), 12)):
        assert found.tolist() == [seen[tuple(text[i : i + 12])] > 1 for i in range(len(text) - 11)]


def test_contaminated_documents(spark):
    question = "On the old farm Alice bought 12 apples and gave Bob 12 kg of them before noon, then walked home again"
    refilled = question.replace("Alice", "Carol").replace("12", "15").replace("Bob", "Dave")
    broken = question.replace("12 apples", "15 apples").replace("12 kg", "16 kg")
    rows = [(1, prose(8, 40) + " " + question), (2, refilled + " " + prose(9, 30)), (3, broken), (4, prose(10, 90)), (5, None), (6, ""), (None, question), (1, "x")]
    docs = spark.createDataFrame([(*r, "h") for r in rows], "doc_id long, text string, h string")
    items = spark.createDataFrame([(7, question), (8, None), (9, "too short"), (None, question)], "item_id long, text string")
    assert rows_of(contaminated(docs, items), "doc_id", "item_id", "refilled") == [(1, 7, False), (2, 7, True)]
    assert contaminated(docs, items.limit(0)).count() == contaminated(docs.limit(0), items).count() == 0


def test_copies_with_other_names_at_sentence_starts_or_in_other_case(spark):
    """The questions are made up for the test."""
    question = "Alice has 5 apples. Alice buys 3 more at the shop. Alice then gives 2 to her brother. How many apples does Alice have in May?"
    named = "Last June Anna met Bob, Carl and Dora near Rome, where Emil sold them 7 old maps of Paris and Vienna"
    texts = [question.replace("Alice", "Carol").replace("5", "7"), question.lower(), question.upper(), named.lower(), named.upper(), prose(12, 50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, named)], "item_id long, text string")
    assert rows_of(contaminated(docs, items), "doc_id", "item_id", "refilled") == [(0, 1, True), (1, 1, False), (2, 1, False), (3, 2, False), (4, 2, False)]


def test_copies_with_a_word_more_or_less_and_several_copies(spark):
    """The question is made up for the test."""
    question = "at noon the baker mixed 12 kg of flour with 7 litres of warm water and then he put 12 kg of dough into the big oven while his son cleaned 30 trays and carried them back to the old shop near the bridge"
    tokens = question.split()
    added = [" ".join([*tokens[:i], "really", *tokens[i:]]) for i in range(1, len(tokens))]
    dropped = [" ".join(tokens[:i] + tokens[i + 1 :]) for i in range(len(tokens))]
    other = question.replace("12", "15").replace("30", "31")
    inconsistent = question.replace("12 kg of flour", "15 kg of flour")
    texts = [*added, *dropped, other + " " + question, inconsistent + " " + question, inconsistent]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert rows_of(contaminated(docs, items), "doc_id") == sorted([(i,) for i in range(len(texts) - 1)], key=repr)


def test_short_items_and_items_of_values_are_found_by_their_words(spark):
    """The questions are made up for the test."""
    five, sums, long_sum = "Who painted the red barn?", "What is 12 + 7 ?", "1 2 3 5 8 13 21 34 55 89"
    texts = [prose(20, 30) + " who painted the red barn " + prose(21, 30), "So: what is 12 + 7?", "what is 12 + 8 ?", f"go on with {long_sum} and so on", "Paris", "Paris is big", prose(22, 60), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, five), (2, sums), (3, long_sum), (4, "Paris?"), (5, ""), (6, None)], "item_id long, text string")
    found = contaminated(docs, items)
    assert rows_of(found, "doc_id", "item_id", "coverage") == [(0, 1, 1.0), (1, 2, 1.0), (3, 3, 1.0), (4, 4, 1.0)]


def test_exact_copies_equal_a_plain_search(spark):
    pick = np.random.default_rng(6)
    texts = [" ".join(pick.choice(["a", "b", "c"], pick.integers(0, 30))) for _ in range(60)]
    items = sorted({" ".join(pick.choice(["a", "b", "c"], pick.integers(1, 8))) for _ in range(40)})
    holds = lambda text, item: f" {item} " in f" {text} " if len(item.split()) >= 4 else text == item
    expected = [(i, j) for i, t in enumerate(texts) for j, item in enumerate(items) if holds(t, item)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert expected and rows_of(found, "doc_id", "item_id") == sorted(expected, key=repr)


def test_phone_numbers_stay_linked_however_they_are_written(spark):
    """All numbers are made up."""
    groups = [["+19745553436", "+1 974 555 3436", "+1 (974) 555-3436", "+1.974.555.3436"], ["+33612345678", "+33 6 12 34 56 78"], ["+352 621 123 456", "+352621123456"]]
    flat = [(i, number) for i, group in enumerate(groups) for number in group]
    # Where a separated number ends before further digits is only known for code 1.
    after = lambda n: " 20 times" if n.startswith("+1") or n[1:].isdigit() else ", 20 times"
    docs = spark.createDataFrame([(i, f"call {n}{after(n)}", "x") for i, n in flat], "doc_id long, text string, _new string")
    got = pseudonyms.pseudonymise(docs, "key")
    assert got.columns == ["doc_id", "_new", "text", "n_replaced"]
    new = {i: set() for i in range(len(groups))}
    for (i, old), row in zip(flat, got.collect()):
        number = row.text.removeprefix("call ").removesuffix(after(old))
        assert number != old and re.sub("[0-9]", "0", number) == re.sub("[0-9]", "0", old)
        new[i].add(re.sub("[^0-9]", "", number))
    assert [len(v) for v in new.values()] == [1, 1, 1]
    assert [v.pop()[:n] for v, n in zip(new.values(), (1, 2, 3))] == ["1", "33", "352"]


def test_pseudonyms_keep_format_and_links(spark):
    """All personal data here is made up."""
    values = ["bob.x7@mail4.example.com", "+1 (974) 555-3436", "4283648832092189", "4283-6488-3209-2189", "43.21.141.162", "2023-05-14", "14.05.2023", "078-05-1120", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"]
    plain = [None, "", "Version 2.0 of 2023", "1234567890123456 and 4.5.6.999 and 2023-02-31"]
    docs = spark.createDataFrame([(i, v, 1) for i, v in enumerate([f"a {v}, b {v}." for v in values] + plain)], "doc_id long, text string, n_replaced int")
    got = [r.text for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    assert got[len(values) :] == plain
    shape = lambda s: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", s)))
    new = []
    for value, text in zip(values, got):
        first, second = re.fullmatch(r"a (.*), b (.*)\.", text).groups()
        assert first == second != value
        new.append(first)
    assert all(shape(a) == shape(b) for a, b in zip(values[1:4], new[1:4]))
    assert new[2] == new[3].replace("-", "") and new[5].split("-") == new[6].split(".")[::-1]
    digits = [int(c) for c in new[2][::-1]]
    assert sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("s"), F.col("id") % 189)
    assert numbers.select(pseudonyms.permuted(F.col("s"), "k", "x", [pseudonyms.DIGITS])).distinct().count() == 1000
    assert spark.range(15 * 7).select(pseudonyms.permuted_number(F.col("id"), "k", "x", (15, 7)).alias("n")).agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()[:] == (105, 0, 104)


def test_fuzzy_trie_finds_one_edit():
    entries = ["idiot", "trash", "scum"]
    trie = FuzzyTrie(entries)

    def distance(word, entry):  # of the entry to the nearest beginning of the word
        row = list(range(len(word) + 1))
        for i, a in enumerate(entry, 1):
            row, old = [i], row
            for j, b in enumerate(word, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (a != b)))
        return min(row)

    pick = random.Random(3)
    for _ in range(3000):
        word = list(pick.choice(entries))
        for _ in range(pick.randrange(4)):
            word[pick.randrange(len(word))] = pick.choice(["", "x", "id", "s", "t"])
        word = "".join(word)
        best = min(distance(word, e) for e in entries)
        found = trie.match(word)
        assert (found[0] if found else None) == (best if best <= 1 else None), word


def test_toxicity_on_held_out_rows(spark):
    """The insults are made up for the test."""
    pick = random.Random(1)

    def text(toxic):
        words = prose(pick.random(), 60).split()
        for _ in range(3 * toxic):
            words[pick.randrange(60)] = pick.choice(["glorphead", "snarkwit", "snarkwit!", "glorphaed"])
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert len(scores) == 602 and max(scores[900], scores[901]) < 0.3
    assert all((scores[i] >= 0.3) == bool(y) for i, _, y in rows if i >= 400)
    assert score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).where("score < 0.3").count() == 602


def test_every_telling_entry_is_learned(spark):
    """300 insults made up for the test, each in 50 of 600 toxic texts."""
    names = ["".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=8)) for i in range(300)]
    rows = [(i, f"{prose(i, 20)} {' '.join(names[(7 * i + k) % 300] for k in range(25))}", 1) for i in range(600)]
    rows += [(i, prose(i, 30), 0) for i in range(600, 1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.drop("toxic"), table.drop("text"))
    assert len(model.entries) > 200 and all(model.trie.match(name) for name in names)
    assert not any(a != b and a.startswith(b) for a in model.entries for b in model.entries)


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (quality.judge_quality(none), simhash.near_duplicates(none), bpe.token_digests(none), passages.remove_repeated_passages(none), pseudonyms.pseudonymise(none, "k")):
        assert result.count() == 0


@pytest.mark.parametrize("width", [1, 2, 3, 5, 8])
def test_run_hashes_tell_runs_of_words_apart(spark, width):
    texts = ["", "a b", "a b a b a b a b a", "b a b a c a b a b a b b", "a a a a a a a a a a"]
    rows = spark.createDataFrame([(t.split(),) for t in texts], "words array<string>").select("words", run_hashes(F.col("words"), width).alias("h")).collect()
    runs = [(tuple(r.words[i : i + width]), r.h[i]) for r in rows for i in range(len(r.words) - width + 1)]
    assert [len(r.h) for r in rows] == [max(len(r.words) - width + 1, 0) for r in rows]
    assert len(set(runs)) == len({words for words, _ in runs}) == len({h for _, h in runs})
