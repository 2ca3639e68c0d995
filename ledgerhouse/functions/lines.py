"""Expressions that turn a raw delivered line into fields.

Delivered files use a bare delimiter, mostly a comma, with no quoting
convention, so a line is split at every delimiter; quotes stay part of the text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_text(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    col = F.col(line) if isinstance(line, str) else line
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def split_fields(text: Column, delimiter: str = ",") -> Column:
    """All fields of a line, trailing empty fields included."""
    return F.split(text, re.escape(delimiter), -1)


def field_count(text: Column) -> Column:
    """Number of fields of a line; an empty line has none."""
    return F.when(text == "", F.lit(0)).otherwise(F.size(split_fields(text)))


def text_field(fields: Column, position: int) -> Column:
    """Field ``position`` (1-based) as verbatim text; empty or missing is NULL."""
    value = F.try_element_at(fields, F.lit(position))
    return F.when(value != "", value)
