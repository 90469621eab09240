"""JSON serialisation of nested documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_timestamp(col: Column | str, data_type: T.DataType | None = None) -> Column:
    """Format a timestamp as ISO 8601 text for a JSON document.

    ``YYYY-MM-DDTHH:MM:SS`` plus a fraction without trailing zeros, if any.  A
    zoned ``timestamp`` also gets its UTC offset in the session time zone; a
    ``timestamp_ntz`` gets none.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, T.TimestampNTZType):
        return F.replace(c.cast("string"), F.lit(" "), F.lit("T"))  # not through the session's zone, which may skip an hour
    seconds = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.regexp_replace(F.date_format(c, ".SSSSSS"), r"\.?0+$", "")
    text = F.concat(seconds, fraction)
    if isinstance(data_type, T.TimestampType):
        text = F.concat(text, F.date_format(c, "XXX"))
    return F.when(c.isNotNull(), text)


def to_sparse_json(col: Column | str) -> Column:
    """Serialise a struct to one line of JSON, leaving out null fields at every depth.

    Null elements inside arrays, empty strings, zeros and empty objects stay.
    Non-ASCII characters are written as they are.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.to_json(c, {"ignoreNullFields": "true"})
