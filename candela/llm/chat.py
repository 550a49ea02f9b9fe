"""Chat formatting: records of any known layout become one training text with a loss mask.

A record's layout is recognised by a hash of its nested field paths. The hash
selects a declarative mapping that reads the record's turns. The template marks
every turn with control strings; control strings inside the texts themselves are
escaped so that they can't be taken for marks, and can be restored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.text import let

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# What follows the opening bracket of the control strings of common chat templates.
CONTROL = "\\|(?:im_start|im_sep|im_end|endoftext|system|user|assistant)\\|>|/?s>|/?INST\\]"


@dataclass(frozen=True)
class Layout:
    """``paths`` are the field paths as in a record's schema, with ``*`` for any plain value.

    The turns are either the elements of the array ``turns``, whose fields ``role``
    and ``text`` are read, or the plain fields in ``fields``, each with its role.
    """

    name: str
    paths: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()


LAYOUTS = [
    Layout("messages", "OBJECT<messages: ARRAY<OBJECT<content: *, role: *>>>", "messages", "role", "content"),
    Layout("conversations", "OBJECT<conversations: ARRAY<OBJECT<from: *, value: *>>>", "conversations", "from", "value"),
    Layout("prompt and response", "OBJECT<prompt: *, response: *>", fields=(("user", "prompt"), ("assistant", "response"))),
    Layout("prompt and completion", "OBJECT<completion: *, prompt: *>", fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout("instruction", "OBJECT<instruction: *, output: *>", fields=(("user", "instruction"), ("assistant", "output"))),
    Layout("instruction with input", "OBJECT<input: *, instruction: *, output: *>", fields=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
]

# Names that other layouts use for the canonical roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def escaped(text: Column) -> Column:
    """Put one more backslash behind the opening bracket of each control string."""
    return F.regexp_replace(text, f"([<\\[])(\\\\*)({CONTROL})", "$1\\\\$2$3")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, f"([<\\[])\\\\(\\\\*)({CONTROL})", "$1$2$3")


def fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a variant, whatever the types of its plain values."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), "\\b[A-Z]+(?:\\([0-9, ]+\\))?(?=[,>]|$)", "*"))


def canonical_turns(record: Column) -> Column:
    """The turns of a variant as ``array<struct<role, text>>``; null for an unknown layout."""
    text = lambda value: F.coalesce(value, F.lit(""))

    def turns(layout: Layout) -> Column:
        if layout.fields:
            return F.array(*[F.struct(F.lit(role).alias("role"), text(F.variant_get(record, f"$.{field}", "string")).alias("text")) for role, field in layout.fields])
        read = F.variant_get(record, f"$.{layout.turns}", f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>")
        return F.transform(read, lambda t: F.struct(text(t[layout.role]).alias("role"), text(t[layout.text]).alias("text")))

    def choose(found: Column) -> Column:
        out = F.when(F.lit(False), turns(LAYOUTS[0]))
        for layout in LAYOUTS:
            out = out.when(found == F.xxhash64(F.lit(layout.paths)), turns(layout))
        return out

    role = lambda name: F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair]), name), name)
    return F.transform(let(fingerprint(record), choose), lambda t: F.struct(role(t["role"]).alias("role"), t["text"].alias("text")))


def format_chats(records: DataFrame, id_col: str = "id", json_col: str = "record") -> DataFrame:
    """``id, parts, formatted`` for each JSON record.

    ``parts`` are the pieces of the training text in order, each with ``loss``:
    true exactly for the texts of assistant turns. ``formatted`` joins them. A
    null text or role counts as empty. Records that aren't JSON or have an
    unknown layout give null in both columns.
    """
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(START), escaped(turn["role"]), F.lit(MIDDLE))
        return F.array(piece(head, F.lit(False)), piece(escaped(turn["text"]), turn["role"] == "assistant"), piece(F.lit(END), F.lit(False)))

    parsed = records.select(F.col(id_col).alias("id"), F.try_parse_json(F.col(json_col)).alias("v"))
    parts = parsed.select("id", F.flatten(F.transform(canonical_turns(F.col("v")), pieces)).alias("parts"))
    return parts.withColumn("formatted", F.array_join(F.transform("parts", lambda p: p["text"]), ""))


def turns_of(formatted: Column) -> Column:
    """The turns read back from a formatted text, as ``array<struct<role, text>>``."""
    marked = F.split(formatted, "<\\|im_end\\|>")
    halves = F.transform(F.slice(marked, 1, F.size(marked) - 1), lambda t: F.split(F.substring(t, F.lit(len(START) + 1), F.length(t)), "<\\|im_sep\\|>"))
    return F.transform(halves, lambda h: F.struct(unescaped(h[0]).alias("role"), unescaped(h[1]).alias("text")))


def records_of_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``id, record``: one JSON record for each conversation that is stored as a row for each turn.

    Turns are ordered by number, those without one first; ties by role and text.
    """
    turn = F.struct(F.col(turn_col).alias("at"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("content"))
    grouped = rows.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    messages = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return grouped.select("id", F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations stored as turns, and sum up what can be read back from the formatted texts."""
    chats = format_chats(records_of_turns(rows)).withColumn("turns", turns_of(F.col("formatted")))
    trained = F.array_join(F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.withColumn("trained", trained).select(
        F.col("id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
