"""Column expressions: built-in Spark functions only, so everything stays in generated code."""

from stargrain.functions.compare import differs, any_differs
from stargrain.functions.dates import (
    MAX_DATE,
    calendar_parts,
    previous_day,
)
from stargrain.functions.draws import uniform, uniform_int
from stargrain.functions.text import normalize_code, split_words

__all__ = [
    "MAX_DATE",
    "any_differs",
    "calendar_parts",
    "differs",
    "normalize_code",
    "previous_day",
    "split_words",
    "uniform",
    "uniform_int",
]
