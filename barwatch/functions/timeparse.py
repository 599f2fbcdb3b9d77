"""Lenient parsing of article publication times into UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time: date, space or T, hh:mm:ss, optional fraction, optional zone.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
ISO_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
# A bare ISO date, read as midnight UTC.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# RFC 1123, such as 'Tue, 05 Mar 2024 14:03:00 GMT'.
RFC_1123 = r"^[A-Z][a-z]{2}, \d{1,2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2} GMT$"


def parse_publication_time(text: Column) -> Column:
    """Timestamp of an ISO date-time, a bare ISO date or an RFC 1123 date; null otherwise.

    Texts without a zone are UTC. Every branch carries an explicit zone, so the
    session time zone never changes the instant.
    """
    iso = F.regexp_replace(text, " ", "T")
    iso_zoned = F.when(iso.rlike(ISO_ZONE_SUFFIX), iso).otherwise(F.concat(iso, F.lit("Z")))
    rfc = F.substring(text, 6, 30)
    day = F.try_to_timestamp(F.regexp_extract(rfc, r"^\d+ \w+ \d+", 0), F.lit("d MMM yyyy"))
    named_right = F.date_format(day, "EEE") == F.substring(text, 1, 3)
    return (
        F.when(text.rlike(ISO_DATETIME), iso_zoned.try_cast("timestamp"))
        .when(text.rlike(ISO_DATE), F.concat(text, F.lit("T00:00:00Z")).try_cast("timestamp"))
        .when(text.rlike(RFC_1123) & named_right, F.try_to_timestamp(rfc, F.lit("d MMM yyyy HH:mm:ss z")))
    )
