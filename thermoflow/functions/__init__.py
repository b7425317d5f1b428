"""Column expressions shared by the operators.  All of them stay JVM-side."""

from thermoflow.functions.codec import utf8_text
from thermoflow.functions.numbers import double_text, is_nan_safe, nan_aware_min, parse_double, parse_long
from thermoflow.functions.text import control_trim, split_fields, space_tokens

__all__ = [
    "control_trim",
    "double_text",
    "is_nan_safe",
    "nan_aware_min",
    "parse_double",
    "parse_long",
    "space_tokens",
    "split_fields",
    "utf8_text",
]
