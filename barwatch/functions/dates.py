"""Date and timestamp expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# An ISO calendar day, optionally followed by a time of day.
ISO_DAY_WITH_OPTIONAL_TIME = (
    r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"
)


def iso_text_to_date(text: Column) -> Column:
    """ISO ``YYYY-MM-DD`` text, a trailing time allowed and dropped, to a date.

    Null when the text is not of that form or not a real calendar day.
    """
    return F.when(
        text.rlike(ISO_DAY_WITH_OPTIONAL_TIME),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant at which a UTC calendar day starts."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)
