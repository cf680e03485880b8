"""Text expressions used by the quality and word-count jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_code(s: Column) -> Column:
    """Upper-case (Unicode rules), then strip leading and trailing U+0020 spaces only.

    Tabs, ideographic spaces and inner spaces survive, as the checks that follow expect.
    """
    return F.trim(F.upper(s))



def split_words(s: Column, separator: str = " ") -> Column:
    """Split at every occurrence of a literal separator, keeping empty tokens.

    ``n`` separators give ``n + 1`` tokens; NULL gives NULL (and so no tokens when exploded).
    """
    import re

    return F.split(s, re.escape(separator), -1)
