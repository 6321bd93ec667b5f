"""Keyed pseudonyms that keep the format of personal data.

Numbers, dates, addresses and secrets are found by pattern and validated.  Each
is then a list of digits with a base for every place, and a Feistel network
permutes the lists of one format: the halves take turns in shifting the other by
a keyed hash.  Equal values get equal pseudonyms in all documents, and different
values of a format different ones.  All of it runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 5
"""Each round shifts both halves, so this is a network of ten Feistel rounds."""

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
KEYWORD = r"(?i:password|passwd|secret|token|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
VALUE = r"(?:(?<=\")[^\"\s]{4,}+|(?<=')[^'\s]{4,}+|(?<![\"'])(?:[^\"'\s]{8,}+|(?=[^\"'\s]*[0-9])[^\"'\s]{4,}+))"
"""A secret behind its keyword: up to the closing quote or white space, however long."""
SECRET = rf"\b(?:AKIA|ASIA)[A-Z0-9]{{16}}\b|\b{KEYWORD}{VALUE}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d\d([./])\d\d[./]\d{4})(?![\d/-])"
NUMBER = r"(?<![\d.-])\d{3}-\d\d-\d{4}(?![\d-])"
PHONE = (
    r"(?<![\d+])\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)|(?<![\d+])\+[2-9]\d{0,2}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d.-])(?:\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4})(?![\d-]|\.\d)"
)
CARD = r"(?<![\d.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\d-])"
VALUES = "|".join((EMAIL, SECRET, ADDRESS, DATE, NUMBER, PHONE, CARD))

KEPT = rf"^(?:AKIA|ASIA|{KEYWORD}|\+(?:1|7|[2-9]\d))"
"""What stays of a value: the kind of key, the word before a secret, the country of a phone number."""

FIRST_DAY, DAYS = "1900-01-01", (17, 4297)
"""The 17 * 4297 days up to 2099-12-31 are permuted among themselves."""


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permuted(digits: Column, bases: Column, key: str, kind: str) -> Column:
    """Another list of digits within the same bases, one-to-one for each key, kind and length."""
    half = F.floor(F.size(digits) / 2).cast("int")
    left, right = (lambda x: F.slice(x, F.lit(1), half)), (lambda x: F.slice(x, half + 1, F.size(x) - half))

    def shifted(side: Column, side_bases: Column, other: Column, turn: Column) -> Column:
        seed = F.concat_ws(",", F.lit(f"{key},{kind}"), F.size(digits), turn, F.array_join(other.cast("array<string>"), ","))

        def shift(inner: Column) -> Column:
            hashed = lambda i: F.sha2(F.concat(F.lit(key), inner, i.cast("string")), 256)
            number = lambda i: F.conv(F.substring(hashed(i), 1, 13), 16, 10).cast("long")
            return F.transform(side, lambda x, i: F.pmod(x + number(i), F.get(side_bases, i)))

        return bound(F.sha2(seed, 256), shift)

    def run(bases: Column) -> Column:
        def both(state: Column, i: Column) -> Column:
            one = shifted(state["l"], bases["l"], state["r"], i * 2)
            return bound(one, lambda l: F.struct(l.alias("l"), shifted(state["r"], bases["r"], l, i * 2 + 1).alias("r")))

        first = F.struct(left(digits).alias("l"), right(digits).alias("r"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), first, both, lambda s: F.concat(s["l"], s["r"]))

    return bound(F.struct(left(bases).alias("l"), right(bases).alias("r")), run)


def permuted_text(text: Column, key: str, kind: str) -> Column:
    """Letters become letters of their case and digits digits; all else stays.

    The first digit of a group stays 0 or 1, or stays above, as in phone numbers.
    """
    digit = lambda c: c.between("0", "9")

    def place(c: Column, leads: Column) -> Column:
        """Least code and number of the characters that ``c`` may become."""
        pair = lambda low, n: F.struct(F.lit(low).cast("long").alias("low"), F.lit(n).cast("long").alias("base"))
        found = F.when(digit(c) & leads & (c >= "2"), pair(50, 8)).when(digit(c) & leads, pair(48, 2)).when(digit(c), pair(48, 10))
        found = found.when(c.between("a", "z"), pair(97, 26)).when(c.between("A", "Z"), pair(65, 26))
        return found.otherwise(F.struct(F.ascii(c).cast("long").alias("low"), F.lit(1).cast("long").alias("base")))

    def run(chars: Column) -> Column:
        leads = lambda i: ~F.coalesce(digit(F.when(i > 0, F.get(chars, i - 1))), F.lit(False))
        return bound(F.transform(chars, lambda c, i: place(c, leads(i))), lambda places: change(chars, places))

    def change(chars: Column, places: Column) -> Column:
        digits = F.zip_with(chars, places, lambda c, x: F.ascii(c) - x["low"])
        made = bound(digits, lambda d: permuted(d, places["base"], key, kind))
        return F.array_join(F.zip_with(places, made, lambda x, d: F.char(x["low"] + d)), "")

    return bound(F.split(text, ""), run)


def _card(value: Column, key: str) -> Column:
    """The first digit stays, the check digit is made anew; what fails the check is no card."""
    bare = lambda x: F.regexp_replace(x, "[ -]", "")
    valid = lambda x: F.call_function("luhn_check", bare(x))
    body = F.concat(F.substring(value, 1, 1), permuted_text(value.substr(F.lit(2), F.length(value) - 2), key, "card"))
    digit = lambda x: F.filter(F.split(F.lit("0123456789"), ""), lambda d: valid(F.concat(x, d)))
    return F.when(valid(value), bound(body, lambda x: F.concat(x, F.get(digit(x), F.lit(0))))).otherwise(value)


def _address(value: Column, key: str) -> Column:
    bases = F.array_repeat(F.lit(256).cast("long"), 4)

    def change(parts: Column) -> Column:
        made = F.array_join(permuted(parts, bases, key, "address").cast("array<string>"), ".")
        return F.when(F.forall(parts, lambda x: x < 256), made).otherwise(value)

    return bound(F.split(value, r"\.").cast("array<long>"), change)


def _date(value: Column, key: str) -> Column:
    """Dates are read day first where both readings are possible."""
    forms = {r"^\d{4}-": ["yyyy-MM-dd"], r"^\d\d\.": ["dd.MM.yyyy"], r"^\d\d/": ["dd/MM/yyyy", "MM/dd/yyyy"]}
    readings = [(F.when(value.rlike(start), F.try_to_date(value, form)), form) for start, x in forms.items() for form in x]
    read = F.coalesce(*(F.when(day.isNotNull(), F.struct(day.alias("day"), F.lit(form).alias("form"))) for day, form in readings))
    bases = F.array(*(F.lit(x).cast("long") for x in DAYS))

    def change(found: Column) -> Column:
        number = F.datediff(found["day"], F.lit(FIRST_DAY)).cast("long")
        split = F.array(F.floor(number / DAYS[1]), number % DAYS[1])
        day = bound(permuted(split, bases, key, "date"), lambda x: F.get(x, F.lit(0)) * DAYS[1] + F.get(x, F.lit(1)))
        made = bound(F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int")), written(found["form"]))
        return F.when(number.between(0, DAYS[0] * DAYS[1] - 1), made).otherwise(value)

    def written(form: Column) -> Callable[[Column], Column]:
        return lambda day: F.coalesce(*(F.when(form == f, F.date_format(day, f)) for _, f in readings))

    return F.coalesce(bound(read, change), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``VALUES`` matched; itself if it isn't valid."""
    kept = F.regexp_extract(value, KEPT, 0)
    name = F.substring_index(value, "@", 1)
    return (
        F.when(value.rlike(f"^(?:{EMAIL})$"), F.concat(permuted_text(name, key, "name"), value.substr(F.length(name) + 1, F.length(value))))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
        .when(value.rlike(f"^(?:{CARD})$"), _card(value, key))
        .otherwise(F.concat(kept, permuted_text(value.substr(F.length(kept) + 1, F.length(value)), key, "value")))
    )


def pseudonymise(docs: DataFrame, key: str, count: str | None = "n_pseudonyms") -> DataFrame:
    """Replace personal data in ``text`` by pseudonyms of the same format.

    Covers e-mail names, phone numbers, payment cards (with a valid check digit),
    IPv4 addresses, numbers like 123-45-6789, calendar dates from 1900 to 2099,
    access keys, and passwords and tokens behind their keyword.  Whoever has
    ``key`` can undo it, so keep it secret, and out of logs too: Spark redacts
    plans by ``spark.redaction.string.regex``.

    All columns and rows stay; a column named ``count`` (values replaced) is added
    or overwritten, unless it is None.  Null texts stay null, texts without such data unchanged.
    """
    text = F.col("text").cast("string")
    values = F.regexp_extract_all(text, F.lit(VALUES), F.lit(0))
    pairs = F.transform(values, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    name = "_found_" + "_".join(docs.columns)
    rows, found = docs.withColumn(name, F.when(text.rlike("[0-9@=:]"), pairs)), F.col(f"`{name}`")
    parts = F.zip_with(F.split(text, VALUES, -1), found["new"], lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    changed = F.size(F.filter(found, lambda x: x["old"] != x["new"]))
    made = {"text": F.when(F.size(found) > 0, F.array_join(parts, "")).otherwise(text)}
    if count:
        made[count] = F.when(found.isNull(), 0).otherwise(changed)
    return rows.withColumns(made).drop(name)
