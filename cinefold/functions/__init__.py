"""Column expressions shared by the jobs: validity rules, parsing, hashing, scoring."""

from cinefold.functions.columns import (
    INT_MAX,
    FIT_INPUT_REASONS,
    dot,
    fit_input_reason,
    null_as_value_count,
    on_scale,
    pair_hash,
    valid_id,
    valid_rating_row,
)
from cinefold.functions.parsing import parse_epoch_seconds, parse_id, parse_rating

__all__ = [
    "INT_MAX",
    "FIT_INPUT_REASONS",
    "dot",
    "fit_input_reason",
    "null_as_value_count",
    "on_scale",
    "pair_hash",
    "valid_id",
    "valid_rating_row",
    "parse_epoch_seconds",
    "parse_id",
    "parse_rating",
]
