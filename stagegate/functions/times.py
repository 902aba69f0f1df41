"""Time handling for the mixed time fields of landed responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time as services emit it: date, optional time with optional
# fraction, optional 'Z' or +hh:mm / -hh:mm offset.  Digit-only strings such as
# '20260309' or '2026' are rejected even though a plain string-to-timestamp
# cast would accept some of them.
_ISO_8601 = (r"^\d{4}-\d{2}-\d{2}"
             r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?"
             r"(Z|[+-]\d{2}:?\d{2})?$")
_HAS_OFFSET = r"(Z|[+-]\d{2}:?\d{2})$"
# The standard's basic format (20260309T182310Z) and offsets of whole hours (+02).
_BASIC = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})"
_HOUR_OFFSET = r"([T ][\d:.]+[+-]\d{2})$"

# JSON numbers above this are epoch milliseconds, all others epoch seconds.
_MILLIS_THRESHOLD = 10_000_000_000

_MICROS_PER_HOUR = 3_600_000_000


def iso_string_to_timestamp(s: Column) -> Column:
    """Parse an ISO 8601 string; no offset means UTC; anything else is NULL.

    The UTC default is made explicit by appending an offset, so the result
    does not depend on the session time zone.
    """
    text = F.regexp_replace(F.regexp_replace(s, _BASIC, "$1-$2-$3T$4:$5:$6"), _HOUR_OFFSET, "$1:00")
    with_zone = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("+00:00")))
    # A date without a time cannot carry an offset; read it as midnight UTC.
    with_zone = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                       F.concat(text, F.lit("T00:00:00+00:00"))).otherwise(with_zone)
    return F.when(text.rlike(_ISO_8601), F.try_to_timestamp(with_zone))


def epoch_number_to_timestamp(num: Column) -> Column:
    """Epoch milliseconds above 1e10, epoch seconds otherwise (0 included)."""
    micros = F.when(num > F.lit(_MILLIS_THRESHOLD), num * F.lit(1000)).otherwise(num * F.lit(1_000_000))
    return F.timestamp_micros(micros.try_cast("bigint"))


def json_time(v: Column) -> Column:
    """Resolve a JSON time field held as a variant to a UTC timestamp.

    JSON numbers are epoch values (milliseconds above 1e10, else seconds);
    JSON strings must be ISO 8601.  Blank, digit-only or other text, JSON null
    and missing fields give NULL.  Precision is microseconds.
    """
    kind = F.schema_of_variant(v)
    is_number = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    number = F.try_variant_get(v, "$", "decimal(38,9)")
    text = F.try_variant_get(v, "$", "string")
    return (F.when(v.isNull(), F.lit(None).cast("timestamp"))
            .when(is_number, epoch_number_to_timestamp(number))
            .when(kind == F.lit("STRING"), iso_string_to_timestamp(text)))


def hour_boundaries(start: Column, end: Column) -> Column:
    """Number of hour boundaries crossed from ``start`` to ``end``.

    10:59 to 11:01 crosses one boundary.  Computed on epoch microseconds, so
    it does not depend on the session time zone.
    """
    def hour_index(ts: Column) -> Column:
        return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))
    return (hour_index(end) - hour_index(start)).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Exact hours from ``start`` to ``end`` as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(_MICROS_PER_HOUR))
