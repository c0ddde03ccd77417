"""Column-level helpers shared by the operators."""

from statframe.functions.columns import (
    decimal_to_double,
    decimal_to_int,
    join_on_keys,
    strip_ws,
    usable,
    value_slab,
)

__all__ = [
    "decimal_to_double",
    "decimal_to_int",
    "join_on_keys",
    "strip_ws",
    "usable",
    "value_slab",
]
