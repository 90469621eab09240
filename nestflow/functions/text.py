"""Text cleanup applied to profile fields and post content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two-character sequence backslash + n (not a line feed) that the cleanup
# replaces with one space.
LITERAL_BACKSLASH_N = "\\n"


def clean_text(col: Column | str) -> Column:
    """Strip every double quote from both ends, then turn backslash-n into a space.

    Trimming repeats until another character is met, so ``'""x"'`` becomes ``'x'``
    and a value of quotes only becomes ``''``.  The replacement runs left to right
    without overlap.  Real line breaks, inner quotes, spaces, case and Unicode are
    kept; null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.btrim(c, F.lit('"'))
    return F.replace(trimmed, F.lit(LITERAL_BACKSLASH_N), F.lit(" "))
