"""Parsing and validation of delivered lines before they enter staging.

A delivered line belongs to a transaction batch file
(``.../transactions_batch_<n>.csv``), to the rate file
(``.../currencies_history.csv``) or to some other file. Each line is judged
once: blank lines (after dropping one trailing carriage return) are *ignored*;
every other line is *accepted* when it fits the declared types of its table and
*rejected* otherwise, with the name of the first rule it fails. Nothing is
dropped silently, so per file ``accepted + rejected + ignored`` equals its
number of distinct lines.

Validation is strict, as a typed bulk load would be: a field is verbatim text
between delimiters (no trimming, no quote handling), an empty field is NULL, and a
non-empty field must have the exact shape of its type before it is cast.
All rules are built-in column expressions, so judging stays inside
whole-stage code generation and scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.lines import field_count, line_text, split_fields, text_field
from ledgerhouse.schemas import (
    CURRENCY_FILE_COLUMNS,
    RATE_TYPE,
    TRANSACTION_COLUMNS,
    VARCHAR_LIMITS,
)

TRANSACTION_FILE_PATTERN = r"transactions_batch_[0-9]+\.csv\z"
RATE_FILE_SUFFIX = "currencies_history.csv"

ACCEPTED = "accepted"
REJECTED = "rejected"
IGNORED = "ignored"

# Shapes a non-empty field must have; `\z` anchors at the very end of the text.
UUID_ANY_CASE = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
RATE = r"^[0-9]{1,4}(\.[0-9]+)?\z"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (src_file, line_no); repeated deliveries of a line are copies."""
    return lines.dropDuplicates(["src_file", "line_no"])


def mark_known(lines: DataFrame, earlier: DataFrame) -> DataFrame:
    """``lines`` with ``known``: whether ``earlier`` holds the same text at the same place of the same file."""
    place = ["src_file", "line_no", "line"]
    known = earlier.select(*place).distinct().withColumn("known", F.lit(True))
    return lines.join(known, place, "left").select(*[lines[c] for c in lines.columns], F.coalesce("known", F.lit(False)).alias("known"))


def file_kind(src_file: Column) -> Column:
    return (
        F.when(src_file.rlike(TRANSACTION_FILE_PATTERN), F.lit("transactions"))
        .when(src_file.endswith(RATE_FILE_SUFFIX), F.lit("currencies"))
        .otherwise(F.lit("other"))
    )


def _integer(value: Column) -> Column:
    return F.when(value.rlike(SIGNED_INTEGER), value.try_cast("bigint"))


def _timestamp(value: Column) -> Column:
    return F.when(value.rlike(DATE_TIME), F.regexp_replace(value, "T", " ").try_cast("timestamp_ntz"))


def _date(value: Column) -> Column:
    return F.when(value.rlike(DATE), value.try_cast("date"))


def _rate(value: Column) -> Column:
    return F.when(value.rlike(RATE), value.try_cast(RATE_TYPE))


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check, or NULL when every check passes."""
    return F.coalesce(*[F.when(failed, F.lit(name)) for name, failed in checks])


def _longer_than(value: Column, limit: int) -> Column:
    return value.isNotNull() & (F.length(value) > limit)


def _bad_cast(raw: Column, typed: Column) -> Column:
    return raw.isNotNull() & typed.isNull()


FIELD_COLUMNS = [f"f{i}" for i in range(1, 10)]


def _transaction_typed(f: list[Column]) -> dict[str, Column]:
    """Typed transaction fields from the nine raw field columns."""
    return {
        "operation_id": F.lower(f[0]),
        "account_number_from": _integer(f[1]),
        "account_number_to": _integer(f[2]),
        "currency_code": f[3],
        "country": f[4],
        "status": f[5],
        "transaction_type": f[6],
        "amount": _integer(f[7]),
        "transaction_dt": _timestamp(f[8]),
    }


def _transaction_reason(n: Column, f: list[Column]) -> Column:
    """First failed rule of a transaction line, from raw fields and typed columns."""
    limits = VARCHAR_LIMITS["transactions"]
    return _first_failure(
        [
            ("field_count", n != len(TRANSACTION_COLUMNS)),
            ("operation_id", f[0].isNotNull() & ~f[0].rlike(UUID_ANY_CASE)),
            ("account_number_from", _bad_cast(f[1], F.col("account_number_from"))),
            ("account_number_to", _bad_cast(f[2], F.col("account_number_to"))),
            ("currency_code", _longer_than(f[3], limits["currency_code"])),
            ("country", _longer_than(f[4], limits["country"])),
            ("status", _longer_than(f[5], limits["status"])),
            ("transaction_type", _longer_than(f[6], limits["transaction_type"])),
            ("amount", _bad_cast(f[7], F.col("amount"))),
            ("transaction_dt", _bad_cast(f[8], F.col("transaction_dt"))),
        ]
    )


def _currency_typed(f: list[Column]) -> dict[str, Column]:
    """Typed rate fields (file order: code, code_with, day, rate)."""
    return {
        "rate_date_update": _date(f[2]),
        "rate_currency_code": f[0],
        "rate_currency_code_with": f[1],
        "currency_with_div": _rate(f[3]),
    }


def _currency_reason(n: Column, f: list[Column]) -> Column:
    """First failed rule of a rate line.

    Any field may be empty (NULL). A day that is there must be a real one, a rate
    must fit DECIMAL(10,6), rounded half up beyond the sixth decimal.
    """
    limits = VARCHAR_LIMITS["currencies"]
    return _first_failure(
        [
            ("field_count", n != len(CURRENCY_FILE_COLUMNS)),
            ("currency_code", _longer_than(f[0], limits["currency_code"])),
            ("currency_code_with", _longer_than(f[1], limits["currency_code_with"])),
            ("date_update", _bad_cast(f[2], F.col("rate_date_update"))),
            ("currency_with_div", _bad_cast(f[3], F.col("currency_with_div"))),
        ]
    )


def judge_lines(lines: DataFrame) -> DataFrame:
    """Every distinct delivered line, comma-delimited, as :func:`judge_distinct_lines` judges it."""
    return judge_distinct_lines(distinct_lines(lines))


def judge_distinct_lines(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Delivered lines, none repeated, with their outcome, reason and typed fields.

    Columns: src_file, line_no, line, kind, outcome, reason, the nine typed
    transaction fields and the four typed rate fields (``rate_`` prefixed for
    the codes and the day, so both kinds fit one row shape). Each step is its
    own projection over named columns, so a line is split once and every
    field is typed once.
    """
    text = F.col("text")
    split = lines.select(
        "src_file",
        "line_no",
        "line",
        file_kind(F.col("src_file")).alias("kind"),
        line_text(F.col("line")).alias("text"),
    ).withColumn("parts", split_fields(text, delimiter))
    raw = split.select(
        "src_file",
        "line_no",
        "line",
        "kind",
        "text",
        F.size("parts").alias("n"),
        *[text_field(F.col("parts"), i + 1).alias(name) for i, name in enumerate(FIELD_COLUMNS)],
    )
    f = [F.col(name) for name in FIELD_COLUMNS]
    kind = F.col("kind")
    is_tx, is_cx = kind == "transactions", kind == "currencies"
    typed = raw.select(
        "*",
        *[F.when(is_tx, c).alias(name) for name, c in _transaction_typed(f).items()],
        *[F.when(is_cx, c).alias(name) for name, c in _currency_typed(f).items()],
    )
    reason = (
        F.when(text == "", F.lit(None).cast("string"))
        .when(is_tx, _transaction_reason(F.col("n"), f))
        .when(is_cx, _currency_reason(F.col("n"), f))
        .otherwise(F.lit("unknown_file"))
    )
    judged = typed.withColumn("reason", reason).withColumn(
        "outcome",
        F.when(text == "", F.lit(IGNORED))
        .when(F.col("reason").isNull(), F.lit(ACCEPTED))
        .otherwise(F.lit(REJECTED)),
    )
    return judged.select(
        "src_file",
        "line_no",
        "line",
        "kind",
        "outcome",
        "reason",
        *TRANSACTION_COLUMNS,
        "rate_date_update",
        "rate_currency_code",
        "rate_currency_code_with",
        "currency_with_div",
    )


def accepted_transactions(judged: DataFrame) -> DataFrame:
    """Accepted transaction lines: src_file, line_no and the nine typed fields."""
    return judged.where((F.col("kind") == "transactions") & (F.col("outcome") == ACCEPTED)).select(
        "src_file", "line_no", *TRANSACTION_COLUMNS
    )


def accepted_currencies(judged: DataFrame) -> DataFrame:
    """Accepted rate lines in table order: src_file, line_no, day, codes, rate."""
    return judged.where((F.col("kind") == "currencies") & (F.col("outcome") == ACCEPTED)).select(
        "src_file",
        "line_no",
        F.col("rate_date_update").alias("date_update"),
        F.col("rate_currency_code").alias("currency_code"),
        F.col("rate_currency_code_with").alias("currency_code_with"),
        "currency_with_div",
    )


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Refused lines with their original text and the first failed rule."""
    return judged.where(F.col("outcome") == REJECTED).select("src_file", "line_no", "line", "reason")


def file_report(judged: DataFrame) -> DataFrame:
    """Per delivered file: total, ignored, accepted and rejected line counts."""
    outcome = F.col("outcome")
    return judged.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count(F.when(outcome == IGNORED, 1)).alias("ignored_lines"),
        F.count(F.when(outcome == ACCEPTED, 1)).alias("accepted_lines"),
        F.count(F.when(outcome == REJECTED, 1)).alias("rejected_lines"),
    )


def raw_fields(lines: DataFrame, width: int = 9) -> DataFrame:
    """Lines split into verbatim text fields, before any typing.

    One row per distinct (src_file, line_no): ``n_fields`` (0 for an empty
    line) and ``field_1`` .. ``field_<width>``; empty fields and fields past
    the end are NULL, fields after ``width`` are only counted.
    """
    text = line_text(F.col("line"))
    fields = split_fields(text)
    return distinct_lines(lines).select(
        "src_file",
        "line_no",
        field_count(text).alias("n_fields"),
        *[F.when(text != "", text_field(fields, i)).alias(f"field_{i}") for i in range(1, width + 1)],
    )
