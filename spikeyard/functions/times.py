"""Timestamp expressions that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, regexp_replace, when

_ISO_LOCAL_TIME = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_WITHOUT_SECONDS = r"[T ]\d\d:\d\d(?!:)"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def _utc_timestamp_sql(name: str) -> str:
    return f"timestampadd(SECOND, unix_seconds({name}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def utc_date(name: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"CAST({_utc_timestamp_sql(name)} AS DATE)")


def utc_text(name: str) -> Column:
    """Format a timestamp as '2020-01-02 03:04:05+00:00', with 6-digit microseconds if non-zero."""
    micros = f"pmod(unix_micros({name}), 1000000)"
    fraction = (
        f"IF({micros} = 0, '', concat('.', lpad(CAST({micros} AS STRING), 6, '0')))"
    )
    return expr(
        f"concat(CAST({_utc_timestamp_sql(name)} AS STRING), {fraction}, '+00:00')"
    )


def parse_instant(name: str) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid."""
    normalized = regexp_replace(name, _WITHOUT_SECONDS, "$0:00")
    with_offset = when(
        normalized.rlike(rf"\A{_ISO_LOCAL_TIME}{_ISO_OFFSET}\z"), normalized
    ).when(normalized.rlike(rf"\A{_ISO_LOCAL_TIME}\z"), concat(normalized, lit("Z")))
    return with_offset.try_cast("timestamp_ltz")
