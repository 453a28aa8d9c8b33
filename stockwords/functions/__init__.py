"""Column-level building blocks: text cleaning, field splitting, segmentation."""

from stockwords.functions.text import (
    HAN_CLASS,
    keep_han,
    normalize_delimiters,
    split_fields,
    strip_noise,
    trim_white_space,
    utc_date,
)

__all__ = [
    "HAN_CLASS",
    "keep_han",
    "normalize_delimiters",
    "split_fields",
    "strip_noise",
    "trim_white_space",
    "utc_date",
]
