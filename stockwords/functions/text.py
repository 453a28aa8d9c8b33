"""Column expressions that clean and split raw news lines.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The basic CJK Unified Ideographs block the jobs treat as "Han": U+4E00..U+9FA5.
HAN_CLASS = "\\u4e00-\\u9fa5"

# Characters the index job keeps before splitting a line into fields:
# ASCII letters and digits, the range U+0020..U+002F (space and !"#$%&'()*+,-./),
# the colon, and the Han block.  Everything else is deleted.  The deleted ranges are listed
# because Java matches a negated class of several ranges six times slower.
_NOT_KEPT = "[\\x00-\\x1f;-@\\[-`{-\\u4dff\\u9fa6-\\x{10ffff}]+"

# A trailing run of an even number of spaces that starts after a non-space
# character or at the start: exactly the separators that leave trailing empty
# fields when the line is split left to right at two spaces.
_TRAILING_SEPARATORS = "(?<! )(?:  )+\\z"

# Field separator of a news line once tabs are normalized: two spaces.
FIELD_SEPARATOR = "  "

# Unicode White_Space plus the four ASCII information separators U+001C..U+001F,
# the set of characters Python's str.strip() removes.
_WHITE = "[\\p{IsWhite_Space}\\x{1c}-\\x{1f}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_han(col: Column | str) -> Column:
    """Delete every character outside U+4E00..U+9FA5.

    Characters are deleted, not replaced by a space, so text on both sides
    fuses: '9月1日' becomes '月日' and '股-份' becomes '股份'.
    """
    return F.regexp_replace(_col(col), "[^" + HAN_CLASS + "]+", "")  # whole runs at once, since most of a line goes


def normalize_delimiters(col: Column | str) -> Column:
    """Turn each tab into two spaces so both delimiter styles parse alike."""
    return F.replace(_col(col), F.lit("\t"), F.lit(FIELD_SEPARATOR))


def strip_noise(col: Column | str) -> Column:
    """Delete characters the index job does not keep.

    Kept: ASCII letters and digits, U+0020..U+002F, ':' and the Han block.
    Note that '?', '=', '_', '~' and full-width punctuation are deleted, so a
    URL such as 'a_b?id=4' becomes 'abid4'.  Apply after normalize_delimiters,
    because this deletes tabs.
    """
    return F.regexp_replace(_col(col), _NOT_KEPT, "")


def split_fields(col: Column | str) -> Column:
    """Split a cleaned line at each two-space separator, left to right.

    Leading and inner empty fields are kept, trailing empty fields dropped, so
    a line that is empty or only separators gives an empty array.
    """
    return split_trimmed(drop_trailing_separators(col))


def drop_trailing_separators(col: Column | str) -> Column:
    """Remove the trailing separators that would only produce trailing empty fields."""
    c = _col(col)  # few lines end in one, and the pattern is tried at every character
    return F.when(c.endswith(FIELD_SEPARATOR), F.regexp_replace(c, _TRAILING_SEPARATORS, "")).otherwise(c)


def split_trimmed(col: Column | str) -> Column:
    """Split text without trailing separators at two spaces; '' gives no field."""
    c = _col(col)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, FIELD_SEPARATOR, -1))


def trim_white_space(col: Column | str) -> Column:
    """Trim leading and trailing white space of any kind (space, tab, CR, LF, U+00A0, U+3000, ...)."""
    return F.regexp_replace(_col(col), "^" + _WHITE + "+|" + _WHITE + "+\\z", "")


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(col), F.current_timezone()))
