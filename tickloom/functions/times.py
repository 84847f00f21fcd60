"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_ISO_TIMESTAMP_PATTERN = rf"{_ISO_DATE_PATTERN}T{_TIME_PATTERN}(\.\d{{1,6}})?"
_RFC_TIMESTAMP_PATTERN = (
    rf"\A(?:{'|'.join(_WEEKDAYS)}), (\d\d?) ({'|'.join(_MONTHS)}) ({_YEAR_PATTERN}) ({_TIME_PATTERN}) "
    r"([+-]\d{4}|GMT)\z"
)


def time_bucket(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the index of the epoch-aligned, `bucket_micros`-wide bucket containing `timestamp`."""
    return floor_div(F.unix_micros(timestamp), bucket_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month containing `timestamp`."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    return F.timestamp_micros(time_bucket(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format `timestamp` as ISO 8601 with microseconds, e.g. 2025-01-02T03:04:05.678900."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    # Casting to string drops trailing zeros from the fraction, so format it separately.
    whole_seconds = F.translate(F.substring(utc_ntz.cast("string"), 1, 19), " ", "T")
    fraction = F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_SECOND))
    return F.format_string("%s.%06d", whole_seconds, fraction)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def parse_iso_date(text: Column) -> Column:
    """Parse `text` as a date; null unless it is a valid date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_feed_date(text: Column) -> Column:
    """Parse a feed publication date into a struct of its format (`form`) and timestamp (`instant`).

    Supported formats are 'rfc' (Tue, 19 Nov 2024 13:25:59 +0530), 'iso' (2024-11-18T16:58:31+05:30)
    and 'zoneless' (ISO without an offset, assumed to be UTC). The struct is null for any other
    format, and `instant` is null for an invalid date, time or offset.
    """

    def parse_as(format_name: str, iso_text: Column) -> Column:
        return F.struct(
            F.lit(format_name).alias("form"),
            iso_text.try_cast("timestamp").alias("instant"),
        )

    month = F.array_position(
        F.lit(_MONTHS), F.regexp_extract(text, _RFC_TIMESTAMP_PATTERN, 2)
    )
    iso_replacement = F.concat(F.lit("$3-"), month.cast("string"), F.lit("-$1T$4$5"))
    rfc_as_iso = F.regexp_replace(text, F.lit(_RFC_TIMESTAMP_PATTERN), iso_replacement)
    return (
        F.when(text.rlike(_RFC_TIMESTAMP_PATTERN), parse_as("rfc", rfc_as_iso))
        .when(
            text.rlike(rf"\A{_ISO_TIMESTAMP_PATTERN}([+-]\d\d:\d\d|Z)\z"),
            parse_as("iso", text),
        )
        .when(
            text.rlike(rf"\A{_ISO_TIMESTAMP_PATTERN}\z"),
            parse_as("zoneless", F.concat(text, F.lit("Z"))),
        )
    )
