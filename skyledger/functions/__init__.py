"""Column expressions shared by the operators and models."""

from skyledger.functions.keys import plain_number_text, surrogate_key, value_text
from skyledger.functions.times import (
    cast_timestamp,
    epoch_to_local_time,
    parse_local_time,
)
from skyledger.functions.json import extract_path, json_has, parse_document
from skyledger.functions.urls import request_url

__all__ = [
    "cast_timestamp",
    "epoch_to_local_time",
    "extract_path",
    "json_has",
    "parse_document",
    "parse_local_time",
    "plain_number_text",
    "request_url",
    "surrogate_key",
    "value_text",
]
