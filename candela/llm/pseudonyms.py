"""Pseudonyms for personal data that keep its format.

Each value found in a text is permuted by a keyed Feistel network within the
values of its own format. The same value therefore becomes the same pseudonym in
every document, two values of one format never share one, and texts keep their shape. Numbers
and dates are validated first: a card number must pass its check digit and gets
a new valid one, an address must have octets up to 255, a date must exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.text import let, positions

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ROUNDS = 8

EMAIL = "(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)+"
DATE = "(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})(?![0-9/-])"
ADDRESS = "(?<![0-9.])[0-9]{1,3}(?:\\.[0-9]{1,3}){3}(?![0-9]|\\.[0-9])"
# International numbers have up to 15 digits, those of the code 1 always 11; any two digits may have a separator between them.
# Digits that follow a separated number of another code after a space count as part of it.
PHONE = "\\+(?:1(?:[ .-]?\\(?[0-9]\\)?){10}|[0-9]{7,15}|[0-9](?:[ .-]?\\(?[0-9]\\)?){6,14})(?![0-9])"
# Country calling codes of one and two digits; all others have three.
COUNTRY_CODE = "^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
SOCIAL = "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
CARD = "(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])"
SECRET = "(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])"
PERSONAL = "|".join([EMAIL, DATE, ADDRESS, PHONE, SOCIAL, SECRET, CARD])

# Days from 1800-01-01 on: the 400 years after which the calendar repeats, as a product of two factors.
FIRST_DAY, DAY_FACTORS = "1800-01-01", (189, 773)


def _mask(key: str, kind: str, turn: Column, other: Column) -> Column:
    """128 hexadecimal digits that depend on the key, the round and the other half."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), other.cast("string")), 512)


def _number(mask: Column, i: Column | int = 0, width: int = 2) -> Column:
    """The number in the ``i``-th group of ``width`` digits of a mask."""
    at = F.pmod(i * F.lit(width), F.lit(128 - 128 % width)) + 1
    return F.conv(F.substring(mask, at, F.lit(width)), 16, 10).cast("long")


def _shift(half: Column, mask: Column, alphabets: list[str]) -> Column:
    """Move each character on within its alphabet; other characters stay."""

    def moved(mask: Column, i: Column) -> Column:
        char = F.substring(half, i + 1, F.lit(1))
        out = F.when(F.lit(False), char)
        for alphabet in alphabets:
            at = F.instr(F.lit(alphabet), char)
            out = out.when(at > 0, F.substring(F.lit(alphabet), (F.pmod(at - 1 + _number(mask, i), F.lit(len(alphabet))) + 1).cast("int"), F.lit(1)))
        return out.otherwise(char)

    return let(mask, lambda m: F.array_join(F.transform(positions(F.length(half)), lambda i: moved(m, i)), ""))


def permuted(value: Column, key: str, kind: str, alphabets: list[str]) -> Column:
    """A keyed permutation of the strings with the same alphabet at each place as ``value``."""
    half = (F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))

    def turn(s: Column, r: Column) -> Column:
        return let(_shift(s["a"], _mask(key, kind, r, s["b"]), alphabets), lambda a: F.struct(a.alias("a"), _shift(s["b"], _mask(key, kind, -r, a), alphabets).alias("b")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def permuted_number(value: Column, key: str, kind: str, factors: tuple[int, int]) -> Column:
    """A keyed permutation of the numbers from 0 up to the product of ``factors``."""
    high, low = factors
    start = F.struct(F.call_function("div", value, F.lit(low)).cast("long").alias("a"), F.pmod(value, F.lit(low)).cast("long").alias("b"))

    def turn(s: Column, r: Column) -> Column:
        a = F.pmod(s["a"] + _number(_mask(key, kind, r, s["b"]), 0, 8), F.lit(high))
        return let(a, lambda a: F.struct(a.alias("a"), F.pmod(s["b"] + _number(_mask(key, kind, -r, a), 0, 8), F.lit(low)).alias("b")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn, lambda s: s["a"] * low + s["b"])


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum whose last digit is 0 for a valid card number."""
    digit = lambda i: F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
    weighed = lambda i: F.when(i % 2 == 0, digit(i)).otherwise(let(2 * digit(i), lambda x: F.when(x > 9, x - 9).otherwise(x)))
    return F.aggregate(F.transform(positions(F.length(digits)), weighed), F.lit(0), lambda s, x: s + x)


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in turn by ``digits``."""
    place = lambda i: F.length(F.regexp_replace(F.substring(shape, F.lit(1), i + 1), "[^0-9]", ""))
    char = lambda i: F.substring(shape, i + 1, F.lit(1))
    return F.array_join(F.transform(positions(F.length(shape)), lambda i: F.when(char(i).rlike("[0-9]"), F.substring(digits, place(i), F.lit(1))).otherwise(char(i))), "")


def _card(value: Column, key: str) -> Column:
    def valid(digits: Column) -> Column:
        body = permuted(F.left(digits, F.length(digits) - 1), key, "card", [DIGITS])
        checked = let(body, lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(luhn_sum(digits) % 10 == 0, let(checked, lambda d: _refill(value, d))).otherwise(value)

    return let(F.regexp_replace(value, "[^0-9]", ""), valid)


def _digits(value: Column, key: str, kind: str) -> Column:
    return let(permuted(F.regexp_replace(value, "[^0-9]", ""), key, kind, [DIGITS]), lambda d: _refill(value, d))


def _phone(value: Column, key: str) -> Column:
    """The country code stays. Separators don't matter: a number has the same new digits however it is written."""

    def renumbered(digits: Column) -> Column:
        code = F.regexp_extract(digits, COUNTRY_CODE, 0)
        return let(code, lambda c: F.concat(c, permuted(F.substring(digits, F.length(c) + 1, F.length(digits)), key, "phone", [DIGITS])))

    return let(let(F.regexp_replace(value, "[^0-9]", ""), renumbered), lambda d: _refill(value, d))


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, "\\."), lambda x: x.cast("long"))
    number = lambda o: F.aggregate(o, F.lit(0).cast("long"), lambda s, x: s * 256 + x)
    written = lambda n: F.array_join(F.array(*[F.pmod(F.shiftright(n, bits), F.lit(256)).cast("string") for bits in (24, 16, 8, 0)]), ".")
    return let(octets, lambda o: F.when(F.forall(o, lambda x: x < 256), let(permuted_number(number(o), key, "address", (65536, 65536)), written)).otherwise(value))


def _date(value: Column, key: str) -> Column:
    def moved(form: str) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
        new = lambda n: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), permuted_number(n, key, "date", DAY_FACTORS).cast("int")), form)
        return let(day, lambda n: F.when((n >= 0) & (n < DAY_FACTORS[0] * DAY_FACTORS[1]), new(n)))

    numeric = F.coalesce(moved("dd/MM/yyyy"), moved("MM/dd/yyyy"))
    return F.coalesce(F.when(value.contains("-"), moved("yyyy-MM-dd")).when(value.contains("/"), numeric).otherwise(moved("dd.MM.yyyy")), value)


def _email(value: Column, key: str) -> Column:
    """The domain stays."""
    local = F.substring_index(value, "@", 1)
    return F.concat(permuted(local, key, "email", [DIGITS, LOWER, UPPER]), F.substring(value, F.length(local) + 1, F.length(value)))


def _secret(value: Column, key: str) -> Column:
    upper = value.rlike("[A-F]")
    new = permuted(F.lower(value), key, "secret", ["0123456789abcdef"])
    return F.when(upper, F.upper(new)).otherwise(new)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that matches ``PERSONAL``; the value itself when it isn't valid."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole(ADDRESS), _address(value, key))
        .when(value.startswith("+"), _phone(value, key))
        .when(whole(SOCIAL), _digits(value, key, "social"))
        .when(whole(SECRET), _secret(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced, and ``n_replaced``, the number of changed values.

    Null texts stay null; texts without personal data stay as they are. The
    result is the same for the same ``key``, which must be kept secret.
    """

    def replaced(found: Column) -> Column:
        between = F.split(F.col(text_col), PERSONAL)
        new = F.transform(found, lambda v: pseudonym(v, key))
        return let(new, lambda n: F.struct(
            F.array_join(F.flatten(F.transform(between, lambda part, i: F.array_compact(F.array(part, F.get(n, i))))), "").alias("text"),
            F.size(F.filter(F.zip_with(found, n, lambda a, b: a != b), lambda changed: changed)).cast("long").alias("n"),
        ))

    found = F.regexp_extract_all(F.col(text_col), F.lit(PERSONAL), F.lit(0))
    unchanged = F.struct(F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n"))
    has_any = F.col(text_col).rlike("[0-9@]")
    out = F.when(has_any, let(found, lambda f: F.when(F.size(f) > 0, replaced(f)).otherwise(unchanged))).otherwise(unchanged)
    new = "new_" + max(docs.columns, key=len)  # no column has this name
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "n_replaced")]
    return docs.withColumn(new, out).select(*rest, F.col(f"`{new}`.text").alias(text_col), F.col(f"`{new}`.n").alias("n_replaced"))
