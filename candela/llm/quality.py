"""Quality rules: base counts per document and divergence from language references.

A reference of a language is the mean histogram over its documents, one over
character classes, one over the language's most common function words and one
over common and all other words. A document whose own histogram is far from its
language's reference (by Jensen-Shannon distance, 0 to 1) is rejected; a
histogram with too few observations is not judged, since short texts diverge by
chance. Menus, tables and word lists hold hardly any function words, so the last
histogram only rejects texts with fewer of them than the reference. It counts the
function words of all listed languages, for texts that mix languages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.text import SPACES, let, positions, stored, words

# Function words whose shares make up the common-word histogram of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "it", "that", "was", "for", "on", "are", "as", "with", "be", "at", "this", "from", "or"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "est", "pour", "qui", "dans", "par", "sur", "au", "avec", "pas"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine", "als"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una", "su", "para", "es", "al"],
}

ANY_COMMON = sorted(set().union(*COMMON_WORDS.values()))

# Character classes in the order they are counted: what one class matches is not seen by the next.
CHAR_CLASSES = ["[a-z]+", "[A-Z]+", "[.,;:!?'\"()-]+", "[0-9]+", "\\p{L}+"]

OTHER = "other"
SYMBOLS = "[#*$%&|<>]+"


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs at least twice in ``tokens``.

    Each window becomes one number, its hash with the window's place written
    into the low part, so that sorting the numbers makes equal windows
    neighbours. Neighbours are then compared word by word.
    """
    n = F.size(tokens)
    window_hash = lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(tokens, i + k) for k in range(width)]), 1)
    keys = F.transform(positions(n - width + 1), lambda i: F.call_function("div", window_hash(i), n) * n + i)

    def places(keys: Column) -> Column:
        place = lambda i: F.pmod(F.get(keys, i), n).cast("int")
        same_words = lambda p, q: F.forall(positions(F.lit(width)), lambda k: F.get(tokens, p + k) == F.get(tokens, q + k))
        pairs = F.transform(keys, lambda x, i: F.when(x - F.get(keys, i - 1) < n, F.when(same_words(place(i), place(i - 1)), F.array(place(i - 1), place(i)))))
        return F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs))))

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - p, F.lit(width))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x)

    return let(let(F.sort_array(keys), places), covered)


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def char_histogram(n_chars: Column, rest: Column) -> Column:
    """Counts of the character classes, then of all other characters.

    ``rest`` is a text without white space and lower-case letters, which were
    ``n_chars`` characters before those letters went.
    """

    def step(classes: list[str], rest: Column, counts: list[Column]) -> Column:
        if not classes:
            return F.array(*counts, F.length(rest))
        return let(
            F.regexp_replace(rest, classes[0], ""),
            lambda left: step(classes[1:], left, [*counts, F.length(rest) - F.length(left)]),
        )

    return step(CHAR_CLASSES[1:], rest, [n_chars - F.length(rest)])


def word_histogram(tokens: Column, lang: Column) -> Column:
    """Counts of the language's common words in ``tokens``; an unlisted language has none."""

    def counts(common: list[str]) -> Column:
        hits = F.filter(tokens, lambda w: w.isin(common))
        return let(hits, lambda h: F.array(*[F.size(F.array_remove(h, c)) for c in common], F.size(h)))

    out = F.array().cast("array<int>")
    for name, common in COMMON_WORDS.items():
        out = F.when(lang == name, counts(common)).otherwise(out)
    # What is left without a word tells how often it occurred.
    return let(out, lambda x: F.transform(F.slice(x, 1, F.greatest(F.size(x) - 1, F.lit(0))), lambda left: F.element_at(x, -1) - left))


def shares(counts: Column) -> Column:
    """Counts as shares of their sum; null when the sum is 0."""
    total = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
    return let(total, lambda t: F.when(t > 0, F.transform(counts, lambda x: x / t)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two arrays of shares."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    total = F.aggregate(terms, F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def quality_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One narrow row per document: base counts and the three histograms.

    A null text counts as empty. A null or unlisted language counts as
    ``other``, which has character shares but no common words.
    """
    lang = F.when(F.col(lang_col).isin(list(COMMON_WORDS)), F.col(lang_col)).otherwise(OTHER)

    def features(tokens: Column) -> Column:
        def counts(chars: Column) -> Column:
            return let(F.regexp_replace(chars, CHAR_CLASSES[0], ""), lambda rest: F.struct(
                F.size(tokens).cast("long").alias("n_words"),
                F.length(chars).cast("long").alias("word_chars"),
                (F.length(rest) - F.length(F.regexp_replace(rest, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                repeated_window_words(tokens).alias("n_repeat_words"),
                char_histogram(F.length(chars), rest).alias("char_counts"),
                let(F.filter(tokens, lambda w: w.isin(ANY_COMMON)), lambda hits: F.struct(
                    word_histogram(hits, lang).alias("word_counts"),
                    F.array(F.size(hits), F.size(tokens) - F.size(hits)).alias("common_counts"),
                )).alias("common"),
            ))

        return let(F.array_join(tokens, ""), counts)

    return docs.select(
        F.col(id_col).alias("doc_id"),
        lang.alias("lang"),
        repeated_lines(F.col(text_col)).alias("n_dup_lines"),
        let(words(F.col(text_col)), features).alias("f"),
    ).select("doc_id", "lang", "f.n_words", "f.word_chars", "f.n_symbols", "n_dup_lines", "f.n_repeat_words", "f.char_counts", "f.common.*")


def language_references(features: DataFrame) -> DataFrame:
    """Per language, the mean shares of character classes, of each common word and of all common words over its documents.

    There is one row per listed language and one for all others, so the table
    has a fixed bound whatever the corpus.
    """
    mean = lambda name, n: F.array(*[F.avg(F.get(F.col(name), F.lit(i))) for i in range(n)])
    return (
        features.select("lang", *[shares(F.col(f"{name}_counts")).alias(name) for name in ("char", "word", "common")])
        .groupBy("lang")
        .agg(mean("char", len(CHAR_CLASSES) + 1).alias("char_shares"), mean("word", len(COMMON_WORDS["en"])).alias("word_shares"), mean("common", 2).alias("common_shares"))
    )


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_char_distance: float = 0.3,
    max_word_distance: float = 0.8,
    min_chars: int = 200,
    min_common_words: int = 20,
    max_common_distance: float = 0.15,
    min_judged_words: int = 50,
) -> DataFrame:
    """Base counts, distances to the language reference and the verdict, one row per row of ``docs``.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_percent`` of their words in repeated three-word windows. The
    others are kept unless a histogram with enough observations is too far from
    the reference. ``common_distance`` compares how many words are common ones; it
    is judged in every text of a listed language with ``min_judged_words`` words.
    Columns of ``docs`` beyond the three named ones are ignored.
    """
    features = stored(quality_features(docs, id_col, text_col, lang_col))
    judged = features.join(F.broadcast(language_references(features)), "lang", "left")
    distance = lambda own, ref: js_distance(shares(F.col(own)), F.col(ref))
    total = F.aggregate("word_counts", F.lit(0).cast("long"), lambda s, x: s + x)
    fewer = (F.col("lang") != OTHER) & (F.get("common_counts", F.lit(0)) < F.get("common_shares", F.lit(0)) * F.col("n_words"))
    far = lambda d, most, enough: F.coalesce((F.col(d) > most) & enough, F.lit(False))
    return (
        judged.withColumns({
            "char_distance": distance("char_counts", "char_shares"),
            "word_distance": distance("word_counts", "word_shares"),
            "common_distance": distance("common_counts", "common_shares"),
            "base_failed": (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        })
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & ~far("char_distance", max_char_distance, F.col("word_chars") >= min_chars)
            & ~far("word_distance", max_word_distance, total >= min_common_words)
            & ~far("common_distance", max_common_distance, fewer & (F.col("n_words") >= min_judged_words)),
        )
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "char_distance", "word_distance", "common_distance", "lang")
    )
