"""Benchmark decontamination that also catches questions with new numbers, names or units.

Texts are reduced to templates: every number, name and unit becomes a typed
placeholder. Windows of template words are joined by their hash with those of
the benchmark items, and so are windows that keep the names as lower-case words,
which finds copies in other upper and lower case. A document counts as contaminated by an item when enough of
the item's windows occur in it and the placeholders in them were refilled
consistently: one value of the item always became the same value in the copy.
Windows at one distance from their place in the item belong together; words added
to or dropped from a copy split it into several such runs, and runs that refill
the item differently belong to different copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.quality import ANY_COMMON
from candela.llm.text import broadcast_if_small, let, positions, stored, words

NUMBER, NAME, UNIT = "\u0001", "\u0002", "\u0003"  # stand before a value of the type, and alone for the placeholder
UNITS = [
    "mm", "cm", "m", "km", "inches", "feet", "yards", "miles", "mg", "g", "kg", "pounds", "ounces", "tons", "ml", "l", "litres", "liters",
    "seconds", "minutes", "hours", "days", "weeks", "months", "years", "km/h", "mph", "percent", "dollars", "euros", "cents", "degrees",
]


def marked_text(text: Column) -> Column:
    """The text in lower case without punctuation; words that are a number, name or unit stand behind their type's mark.

    A name is a capitalised word, wherever it stands in its sentence, that is no
    common function word; a unit is a listed word after a number.
    """
    # Each pattern begins with what few places in a text fit, so that most are passed over at once.
    plain = F.regexp_replace(text, "[^\\p{L}\\p{N}\\s]+", "")
    named = F.regexp_replace(plain, f"(?=\\p{{Lu}})(?<!\\S)(?!(?iu:{'|'.join(ANY_COMMON)})(?!\\S))", NAME)
    numbered = F.regexp_replace(F.lower(named), "(?=[0-9])(?<!\\S)", NUMBER)
    units = "|".join(sorted((u.replace("/", "") for u in UNITS), key=len, reverse=True))
    return F.regexp_replace(numbered, f"([0-9]\\s{{1,3}})(?=(?:{units})(?!\\S))", f"$1{UNIT}")


def marked_words(text: Column) -> Column:
    """The words of ``marked_text``."""
    return words(marked_text(text))


def is_slot(word: Column) -> Column:
    return word < "\u0004"


def is_name(word: Column) -> Column:
    return word.startswith(NAME)


def run_hashes(tokens: Column, width: int) -> Column:
    """A hash of each run of ``width`` words, in order, made from the hashes of its first and its last half."""
    if width == 1:
        return F.transform(tokens, lambda w: F.xxhash64(w))
    half = (width + 1) // 2
    later = lambda h: F.slice(h, width - half + 1, F.size(h))
    joined = lambda h: F.zip_with(F.slice(h, 1, F.greatest(F.size(h) - (width - half), F.lit(0))), later(h), lambda a, b: F.xxhash64(a, b))
    return let(run_hashes(tokens, half), joined)


def window_hashes(marked: Column, width: int) -> Column:
    """``typed, cased`` for each run of ``width`` words of a ``marked_text``, in order.

    ``typed`` is a hash of the words with placeholders for all marked values. In
    ``cased`` names are words like any other, so upper and lower case don't change it.
    """
    typed = F.regexp_replace(marked, f"([{NUMBER}{NAME}{UNIT}])\\S+", "$1")
    cased = F.translate(F.regexp_replace(marked, f"([{NUMBER}{UNIT}])\\S+", "$1"), NAME, "")
    return F.zip_with(run_hashes(words(typed), width), run_hashes(words(cased), width), lambda t, c: F.struct(t.alias("typed"), c.alias("cased")))


def each_hash(windows: DataFrame) -> DataFrame:
    """``windows`` with a row for each different hash ``h`` of its column ``w``."""
    hashes = F.when(F.col("w.typed") == F.col("w.cased"), F.array("w.typed")).otherwise(F.array("w.typed", "w.cased"))
    return windows.withColumn("h", F.explode(hashes)).drop("w")


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, width: int, min_literals: int) -> DataFrame:
    """``item_id, tokens, at, h`` for the windows that hold at least ``min_literals`` plain words.

    Where an item has no such window, its names count as plain words.
    """
    marked = items.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("item_id"), marked_text(F.col(text_col)).alias("marked"))
    windows = marked.select("item_id", words(F.col("marked")).alias("tokens"), F.posexplode(window_hashes(F.col("marked"), width)).alias("at", "w"))
    literals = lambda plain: F.size(F.filter(F.slice("tokens", F.col("at") + 1, F.lit(width)), plain)) >= min_literals
    judged = windows.withColumns({"refillable": literals(lambda w: ~is_slot(w)), "telling": literals(lambda w: ~is_slot(w) | is_name(w))})
    any_refillable = F.max("refillable").over(Window.partitionBy("item_id"))
    chosen = judged.withColumn("any_refillable", any_refillable).where(F.when(F.col("any_refillable"), F.col("refillable")).otherwise(F.col("telling")))
    with_hash = chosen.withColumn("w", F.when(F.col("refillable"), F.col("w")).otherwise(F.struct(F.col("w.cased").alias("typed"), F.col("w.cased").alias("cased"))))
    return each_hash(with_hash.select("item_id", "tokens", "at", "w"))


def agreeing_runs(runs: Column) -> Column:
    """For each of ``runs``, the ``ats`` and value ``pairs`` of it and all runs that agree with it, the largest first.

    A run agrees when no value of the item stands for two values in the pairs so far.
    """
    clash = lambda pairs, more: F.exists(more, lambda p: F.exists(pairs, lambda q: (p["a"] == q["a"]) & (p["b"] != q["b"])))

    def add(copy: Column, run: Column) -> Column:
        joined = F.struct(F.array_union(copy["ats"], run["ats"]).alias("ats"), F.array_union(copy["pairs"], run["pairs"]).alias("pairs"))
        return F.when(clash(copy["pairs"], run["pairs"]), copy).otherwise(joined)

    ordered = F.reverse(F.array_sort(F.transform(runs, lambda x: F.struct(F.size(x["ats"]).alias("n"), x["ats"].alias("ats"), x["pairs"].alias("pairs")))))
    return let(ordered, lambda all_runs: F.transform(all_runs, lambda first: F.aggregate(all_runs, F.struct(first["ats"].alias("ats"), first["pairs"].alias("pairs")), add)))


def word_runs(text: Column, n: Column) -> Column:
    """``at, h, whole`` for each run of ``n`` words of ``text``: its place, a hash of the lower-case words, and whether it is all of the text."""
    hashes = F.transform(words(F.lower(F.regexp_replace(text, "[^\\p{L}\\p{N}\\s]+", ""))), lambda w: F.xxhash64(w))
    run = lambda x, i: F.struct(i.alias("at"), F.xxhash64(F.slice(x, i + 1, n)).alias("h"), (F.size(x) == n).alias("whole"))
    return let(hashes, lambda x: F.transform(positions(F.size(x) - n + 1), lambda i: run(x, i)))


def exact_copies(rows: DataFrame, items: DataFrame, width: int, min_words: int, min_coverage: float) -> DataFrame:
    """``doc_id, item_id, coverage, refilled`` for copies of ``items`` (``item_id, text``) in ``rows``, word by word.

    An item is searched as one run of all its words, or in runs of ``width`` words
    if it is longer. Items of fewer than ``min_words`` words occur in clean texts
    as well, so they count only where they are a document's whole text.
    """
    size = F.size(word_runs(F.col("text"), F.lit(1)))
    sized = items.withColumn("n", F.least(size, F.lit(width))).where("n > 0")
    runs = stored(sized.select("item_id", "n", F.explode(word_runs(F.col("text"), F.col("n"))).alias("r")).select("item_id", "n", "r.at", "r.h"))
    totals = runs.groupBy("item_id").agg(F.count("*").alias("n_windows"))
    lengths = [row.n for row in runs.select("n").distinct().collect()]  # at most ``width`` numbers
    if not lengths:
        return rows.limit(0).select("doc_id", F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"), F.lit(0.0).alias("coverage"), F.lit(False).alias("refilled"))
    every_length = F.flatten(F.array(*[F.transform(word_runs(F.col("text"), F.lit(n)), lambda r: F.struct(r["h"].alias("h"), r["whole"].alias("whole"))) for n in lengths]))
    places = rows.select("doc_id", F.explode(F.array_distinct(every_length)).alias("r")).select("doc_id", "r.h", "r.whole")
    hits = places.join(broadcast_if_small(runs), "h").where((F.col("n") >= min_words) | F.col("whole"))
    held = hits.groupBy("doc_id", "item_id").agg(F.count_distinct("at").alias("n_held")).join(broadcast_if_small(totals), "item_id")
    return held.select("doc_id", "item_id", (F.col("n_held") / F.col("n_windows")).alias("coverage"), F.lit(False).alias("refilled")).where(F.col("coverage") >= min_coverage)


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 8,
    min_literals: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """``doc_id, item_id, coverage, refilled``: the items found in each contaminated document.

    ``coverage`` is the share of the item's windows that the document holds with
    consistent values, at least ``min_coverage``; ``refilled`` tells that some value was changed.
    Clean documents have no row. Items without a window of ``width`` words that
    holds ``min_literals`` plain ones are searched by their exact words; those of
    fewer than ``min_literals`` words count only as a document's whole text. Null
    texts hold nothing, and rows without an id are not reported. Rows that share
    an id count as one document.
    """
    windows = stored(benchmark_windows(items, item_id_col, item_text_col, width, min_literals))
    item = stored(windows.groupBy("item_id").agg(F.count_distinct("at").alias("n_windows"), F.first("tokens").alias("item_tokens")))
    others = items.where(F.col(item_id_col).isNotNull()).select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).join(item, "item_id", "left_anti")
    text = F.col(text_col)
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("row"), text.alias("text"))

    places = each_hash(rows.select("doc_id", "row", F.posexplode(let(marked_text(F.col("text")), lambda t: window_hashes(t, width))).alias("place", "w")))
    hits = places.join(broadcast_if_small(windows.select("h", "item_id", "at")), "h")
    runs = hits.groupBy("doc_id", "item_id", "row", (F.col("place") - F.col("at")).alias("shift")).agg(F.collect_set("at").alias("ats"))
    found = runs.groupBy("doc_id", "item_id").agg(F.collect_list(F.struct("row", "shift", "ats")).alias("runs"))
    n_held = F.size(F.array_distinct(F.flatten("runs.ats")))
    found = stored(found.join(broadcast_if_small(item.select("item_id", "n_windows")), "item_id").where(n_held / F.col("n_windows") >= min_coverage))

    def values(tokens: Column) -> Column:
        """Pairs of an item's value and the document's value of the same type in the same slot of a window that matched."""
        inside = F.array_distinct(F.flatten(F.transform("ats", lambda at: F.sequence(at, at + width - 1))))
        pairs = F.transform(inside, lambda i: F.struct(F.get("item_tokens", i).alias("a"), F.get(tokens, i + F.col("shift")).alias("b")))
        return F.array_distinct(F.filter(pairs, lambda p: is_slot(p["a"]) & (F.left(p["a"], F.lit(1)) == F.left(p["b"], F.lit(1)))))

    # The finds grow with the corpus, so only the ids are sent out to pick the texts; runs and words join afterwards.
    texts = rows.join(broadcast_if_small(found.select("doc_id").distinct()), "doc_id", "left_semi").select("doc_id", "row", marked_words(F.col("text")).alias("tokens"))
    each_run = found.select("doc_id", "item_id", "n_windows", F.explode("runs").alias("run")).select("doc_id", "item_id", "n_windows", "run.*")
    pairs = (
        each_run.join(texts.dropDuplicates(["doc_id", "row"]), ["doc_id", "row"])
        .join(broadcast_if_small(item.select("item_id", "item_tokens"), 100_000), "item_id")
        .select("doc_id", "item_id", "n_windows", "ats", let(F.col("tokens"), values).alias("pairs"))
    )
    consistent = pairs.where(F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["a"]))))
    copies = consistent.groupBy("doc_id", "item_id", "n_windows").agg(F.collect_list(F.struct("ats", "pairs")).alias("runs"))
    best = copies.select("doc_id", "item_id", "n_windows", F.array_max(F.transform(agreeing_runs(F.col("runs")), lambda c: F.struct(
        F.size(c["ats"]).alias("n"), F.exists(c["pairs"], lambda p: p["a"] != p["b"]).alias("refilled")
    ))).alias("best"))
    refillable = best.select("doc_id", "item_id", (F.col("best.n") / F.col("n_windows")).alias("coverage"), "best.refilled").where(F.col("coverage") >= min_coverage)
    return refillable.unionByName(exact_copies(rows, others, width, min_literals, min_coverage))
