"""Scalar and small aggregate column expressions (all built-in Spark functions)."""

from crashlens.functions.scalar import (
    as_text,
    damage_level,
    is_integer_text,
    is_valid_vin,
    is_zip5,
    join_ranked,
    label_pair,
    normalise_text,
    safe_int,
    starts_with_driver,
    zip5,
)

__all__ = [
    "as_text",
    "damage_level",
    "is_integer_text",
    "is_valid_vin",
    "is_zip5",
    "join_ranked",
    "label_pair",
    "normalise_text",
    "safe_int",
    "starts_with_driver",
    "zip5",
]
