"""Column expressions shared by the loaders, the mart and the staging parser."""

from ledgerhouse.functions.keys import account_text, audit_columns, hash_key, load_timestamp
from ledgerhouse.functions.lines import line_text, split_fields, text_field

__all__ = [
    "account_text",
    "audit_columns",
    "hash_key",
    "line_text",
    "load_timestamp",
    "split_fields",
    "text_field",
]
