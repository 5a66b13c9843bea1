"""Pseudonyms that keep the format of personal data.

Validated numbers and dates are permuted within their format by a keyed
Feistel network: a card number becomes another valid card number, a date
another date.  The same value gets the same pseudonym in every document, so
records stay linked, and only the key's holder could invert it.  Everything
is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FOURS = r"\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}"
#: How card numbers are usually written.
GROUPED = rf"(?:{FOURS}|\d{{4}} \d{{6}} \d{{4,5}}|\d{{4}}-\d{{6}}-\d{{4,5}}|\d{{13,19}})(?![\w-])"
#: Five groups of four or a short last group may be a card and a year or code beside it, which the check digit tells.
#: Other groupings end where a usual one begins.
CARD = "|".join([
    r"\d{4}(?:[ -]\d{4}){4}(?![\w-]| \d{4}(?!\d))",
    rf"(?:{FOURS})[ -]\d{{3}}(?![\w-]| \d)",
    GROUPED,
    rf"\d(?:\d|[ -](?!{GROUPED})\d){{12,18}}(?![\w-])",
])
#: Formats by kind, in the order in which they are tried; none matches inside a longer word or number.
FORMATS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "address": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "date": r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\w/-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]\d{3}[ .-]\d{4}(?!\w|-\d)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": rf"(?<![\w.-])(?:{CARD})",
}
ANY = "|".join(f"(?:{p})" for p in FORMATS.values())
FIRST_DAY, DAYS = "1900-01-01", (270, 270)  # dates up to the middle of 2099


def feistel(value: Column, left: Column | int, right: Column | int, key: str, tweak: str) -> Column:
    """Permute the integers from 0 to ``left * right - 1``: one half is shifted by a keyed hash of the other in turn."""
    left, right = (F.lit(x).cast("long") if isinstance(x, int) else x.cast("long") for x in (left, right))

    def shift(step: Column, half: Column, size: Column) -> Column:
        text = F.concat_ws(":", F.lit(key), F.lit(tweak), step.cast("string"), half.cast("string"), left.cast("string"), right.cast("string"))
        return F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 13), 16, 10).cast("long") % size

    def turn(state: Column, step: Column) -> Column:
        a, b = state["a"], state["b"]
        even = step % 2 == 0
        return F.struct(
            F.when(even, (a + shift(step, b, left)) % left).otherwise(a).alias("a"),
            F.when(even, b).otherwise((b + shift(step, a, right)) % right).alias("b"),
        )

    low = value % right
    start = F.struct(F.round((value - low) / right).cast("long").alias("a"), low.cast("long").alias("b"))
    return F.aggregate(F.lit(list(range(ROUNDS))), start, turn, lambda s: s["a"] * right + s["b"])


def permute_digits(digits: Column, key: str, tweak: str) -> Column:
    """Another string of as many digits (up to 18)."""
    size = F.length(digits)
    half = (size / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    return F.lpad(feistel(digits.cast("long"), power(half), power(size - half), key, tweak).cast("string"), size, "0")


def _luhn(digits: Column) -> Column:
    """The check digit that makes ``digits`` a valid card number."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2).otherwise(c.cast("int")))
    total = F.aggregate(places, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return ((F.lit(10) - total % 10) % 10).cast("string")


def _fill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in order."""
    before = lambda i: F.length(F.regexp_replace(F.substring(form, F.lit(1), i), r"\D", ""))
    return F.array_join(F.transform(F.split(form, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substring(digits, before(i) + 1, F.lit(1))).otherwise(c)), "")


def _replace_card(found: Column, key: str) -> Column:
    """``found`` with another number for the valid card number in it: its usual beginning, all of it or its last four groups."""

    def valid(number: Column) -> Column:
        digits = F.regexp_replace(number, r"\D", "")
        size = F.length(digits)
        return F.when(size.between(13, 19), F.substring(digits, -1, 1) == _luhn(F.substring(digits, F.lit(1), size - 1))).otherwise(False)

    def other(number: Column) -> Column:
        digits = F.regexp_replace(number, r"\D", "")
        fresh = F.concat(F.substring(digits, 1, 1), permute_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card"))
        at = F.instr(found, number)
        before, after = F.substring(found, F.lit(1), at - 1), F.substring(found, at + F.length(number), F.length(found))
        return F.concat(before, _fill(number, F.concat(fresh, _luhn(fresh))), after)

    usual = F.regexp_extract(found, f"^{GROUPED}", 0)
    last = F.regexp_extract(found, rf"(?<=[ -])(?:{FOURS})$", 0)
    numbers = F.filter(F.array(usual, found, last), valid)
    return F.coalesce(F.get(F.transform(F.slice(numbers, 1, 1), other), F.lit(0)), found)


def pseudonym(found: Column, key: str) -> Column:
    """What stands in for one matched value; the value itself if it isn't valid."""
    is_kind = lambda kind: found.rlike(f"^(?:{FORMATS[kind]})$")
    digits = F.regexp_replace(found, r"\D", "")
    size = F.length(digits)

    card = _replace_card(found, key)

    # Country and first area digit stay; numbers with and without a country code share the last nine digits.
    kept = size - 9
    phone = _fill(found, F.concat(F.substring(digits, F.lit(1), kept), permute_digits(F.substring(digits, -9, 9), key, "phone")))

    parts = F.split(found, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda s, p: s * 256 + p.cast("long"))
    other = feistel(number, 1 << 16, 1 << 16, key, "address")
    address = F.concat_ws(".", *[(F.shiftright(other, s) % 256).cast("string") for s in (24, 16, 8, 0)])

    date = found
    # Where both readings are dates, the day comes first.
    for sign, form in (("/", "MM/dd/yyyy"), ("/", "dd/MM/yyyy"), (r"\.", "dd.MM.yyyy"), ("-", "yyyy-MM-dd")):
        day = F.datediff(F.try_to_timestamp(found, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        moved = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), feistel(day.cast("long"), *DAYS, key, "date").cast("int")), form)
        date = F.when(found.rlike(sign) & day.between(0, DAYS[0] * DAYS[1] - 1), moved).otherwise(date)

    # A mail address is linked by a keyed number in place of its name, at a reserved domain.
    name = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{key}:email:"), F.lower(found)).cast("binary"), 256), 1, 15), 16, 10)
    return (
        F.when(is_kind("email"), F.concat(F.lit("person"), name, F.lit("@example.invalid")))
        .when(is_kind("address"), address)
        .when(is_kind("date"), date)
        .when(is_kind("phone"), phone)
        .when(is_kind("social"), _fill(found, permute_digits(digits, key, "social")))
        .otherwise(card)
    )


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in ``text``; adds ``replaced``, how many values changed.

    Covers mail addresses, IPv4 addresses, dates from 1900 to 2099, phone
    numbers, US social security numbers and card numbers with a right check
    digit.  A null text stays null with 0 replaced; a column ``replaced`` of
    ``docs`` is overwritten, others are kept.
    """
    column = F.col(text)
    found = F.regexp_extract_all(column, F.lit(ANY), F.lit(0))
    marked = docs.withColumn("_found", F.when(column.rlike("[0-9@]"), found))
    marked = marked.withColumn("_fresh", F.transform("_found", lambda v: pseudonym(v, key)))
    # Text between the matches; there is always one piece more than matches.
    between = F.split(column, ANY, -1)
    woven = F.array_join(F.transform(between, lambda piece, i: F.concat(piece, F.coalesce(F.get("_fresh", i), F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_fresh", lambda a, b: a != b), lambda x: x))
    some = F.size("_found") > 0
    return marked.withColumn("replaced", F.when(some, changed).otherwise(0)).withColumn(text, F.when(some, woven).otherwise(column)).drop("_found", "_fresh")
