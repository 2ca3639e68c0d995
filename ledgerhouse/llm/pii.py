"""Format-preserving pseudonyms for personal data.

A keyed permutation replaces each value by another of the same format. Equal
values get equal pseudonyms in all documents, different values different ones,
and who has the key can turn them back.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.ordering import permuted
from ledgerhouse.llm.spans import replaced
from ledgerhouse.llm.tables import read_corpus

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
DATE = r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\d/-])"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"
PRIVATE = "|".join([EMAIL, PHONE, ADDRESS, DATE, SOCIAL, CARD])

KEY_SETTING = "spark.ledgerhouse.pseudonymKey"
PUBLIC_KEY = "corpus"  # for trials only

_DAYS = 73_049  # 1900-01-01 to 2099-12-31
_ALPHABETS = [("0", "9", 10), ("a", "z", 26), ("A", "Z", 26)]


def _moved(chars: Column, other: Column, key: str, turn: Column) -> Column:
    """``chars``, each moved on in its alphabet by an amount that ``other`` decides."""

    def move(char: Column, at: Column) -> Column:
        by = F.pmod(F.xxhash64(F.lit(key), turn, at, F.array_join(other, "")), F.lit(10 * 26))
        out = char
        for first, last, size in _ALPHABETS:
            code = F.lit(ord(first)) + (F.ascii(char) - ord(first) + by) % size
            out = F.when(char.between(first, last), F.char(code)).otherwise(out)
        return out

    return F.transform(chars, move)


def pseudonym(value: Column, key: str, rounds: int = 8) -> Column:
    """A keyed permutation of texts of one format: digits stay digits, letters letters, the rest as it is.

    A Feistel network over the two halves of ``value``; each turn moves the
    characters of one half by amounts that depend on the other half only.
    """
    chars = F.split(value, "")
    half = F.floor(F.size(chars) / 2).cast("int")
    halves = F.struct(F.slice(chars, F.lit(1), half).alias("a"), F.slice(chars, half + 1, F.size(chars)).alias("b"))

    def turn(s: Column, i: Column) -> Column:
        return F.struct(s["b"].alias("a"), _moved(s["a"], s["b"], key, i).alias("b"))

    joined = lambda s: F.concat(F.array_join(s["a"], ""), F.array_join(s["b"], ""))
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), halves, turn, joined)


def _digits_from(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced, in order, by those of ``digits``."""
    start = F.struct(F.lit(0).alias("n"), F.lit("").alias("out"))

    def put(s: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        n = s["n"] + is_digit.cast("int")
        return F.struct(n.alias("n"), F.concat(s["out"], F.when(is_digit, F.substring(digits, n, F.lit(1))).otherwise(char)).alias("out"))

    return F.aggregate(F.split(text, ""), start, put, lambda s: s["out"])


def _luhn(digits: Column) -> Column:
    """The check sum (mod 10) of a card number; 0 for a valid one."""
    places = F.reverse(F.split(digits, ""))
    twice = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(places, lambda c, i: F.when(i % 2 == 1, twice(F.ascii(c) - 48)).otherwise(F.ascii(c) - 48))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[ -]", "")
    body = pseudonym(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    check = (10 - _luhn(F.concat(body, F.lit("0")))) % 10
    return F.when(_luhn(digits) == 0, _digits_from(value, F.concat(body, check.cast("string")))).otherwise(value)


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = permuted(F.aggregate(parts, F.lit(0).cast("long"), lambda a, b: a * 256 + b), 1 << 32, key)
    shown = F.transform(F.array(*[F.lit(24 - 8 * i) for i in range(4)]), lambda s: F.floor(number / F.pow(F.lit(2), s)).cast("long") % 256)
    return F.when(F.exists(parts, lambda p: p > 255), value).otherwise(F.array_join(shown.cast("array<string>"), "."))


def _date(value: Column, key: str) -> Column:
    out = value
    for mark, form in (("-", "yyyy-MM-dd"), (".", "dd.MM.yyyy"), ("/", "MM/dd/yyyy")):
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)), F.lit("1900-01-01"))
        new = F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), permuted(day, _DAYS, key).cast("int")), form)
        out = F.when(F.contains(value, F.lit(mark)) & day.between(0, _DAYS - 1), new).otherwise(out)
    return out


def _private(value: Column, key: str) -> Column:
    """The pseudonym of one match of :data:`PRIVATE`; what turns out invalid stays."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    code = F.regexp_extract(value, r"^\+\d{1,3}", 0)
    local = F.substring_index(value, "@", 1)
    return (
        F.when(F.contains(value, F.lit("@")), F.concat(pseudonym(local, key), F.substring(value, F.length(local) + 1, F.length(value))))
        .when(F.startswith(value, F.lit("+")), F.concat(code, pseudonym(F.substring(value, F.length(code) + 1, F.length(value)), key)))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole(SOCIAL), pseudonym(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by pseudonyms under ``key``.

    Replaced are: the name part of e-mail addresses; phone numbers but for their
    country code; IPv4 addresses; valid dates from 1900 to 2099; social security
    numbers; card numbers with a right check digit, which get a right one again.
    Numbers that fail validation stay. NULL and empty texts stay as they are, as
    do all other columns and repeated rows.
    """
    return docs.withColumn("text", replaced(F.col("text"), PRIVATE, lambda value: _private(value, key)))


def job_key(spark: SparkSession) -> str:
    """The secret key of the session's setting :data:`KEY_SETTING`.

    Without it a key that everybody can read here is used, with a warning: such
    pseudonyms keep equal values linked, but can be turned back.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(f"{KEY_SETTING} isn't set: pseudonyms under the public key can be turned back", stacklevel=2)
    return key or PUBLIC_KEY


def documents_without_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data, and the number of values looked at."""
    docs = read_corpus(spark, folder, "documents")
    values = F.coalesce(F.regexp_count("text", F.lit(PRIVATE)), F.lit(0)).cast("long")
    return pseudonymised(docs.withColumn("n_values", values), job_key(spark)).select("doc_id", "text", "n_values")
