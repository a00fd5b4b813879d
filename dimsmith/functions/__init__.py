"""Column expressions shared by every job."""

from dimsmith.functions.expr import (
    MAX_DATE,
    class_code,
    class_code_hex,
    date_key,
    fingerprint,
    join_text,
    log_time,
    null_token,
    parse_date,
    sha256_hex,
    surrogate_key,
    whole_units,
)

__all__ = [
    "MAX_DATE",
    "class_code",
    "class_code_hex",
    "date_key",
    "fingerprint",
    "join_text",
    "log_time",
    "null_token",
    "parse_date",
    "sha256_hex",
    "surrogate_key",
    "whole_units",
]
