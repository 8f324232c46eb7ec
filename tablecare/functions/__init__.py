"""Column-level helpers: keyed random draws and small text and number functions."""

from tablecare.functions.keyed import (
    draw_index,
    draw_whole,
    fair_flag,
    keyed_bits,
    keyed_uuid,
    uniform,
)
from tablecare.functions.text import (
    concat_skip_nulls,
    format_large_number,
    round_away,
    try_number,
)

__all__ = [
    "draw_index", "draw_whole", "fair_flag", "keyed_bits", "keyed_uuid", "uniform",
    "concat_skip_nulls", "format_large_number", "round_away", "try_number",
]
