"""UTC date and time utilities that do not depend on the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Inclusive epoch millisecond bounds for the years 1 to 9999.
MIN_MILLIS = -62_135_596_800_000
MAX_MILLIS = 253_402_300_799_999

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the epoch, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a Spark timestamp literal."""
    return F.expr(f"timestamp_micros({epoch_micros(dt)})")


def period_number(time_col: str, seconds: int) -> Column:
    """Return the number of whole periods of ``seconds`` between the epoch and a timestamp."""
    return F.expr(f"floor(unix_seconds({time_col}) / {seconds})")


def period_start(time_col: str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    return F.timestamp_seconds(period_number(time_col, seconds) * seconds)


def utc_day(time_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(time_col, DAY).cast("int"))


def iso_time(time_col: str) -> Column:
    """Format a timestamp as ISO 8601 with ``+00:00`` and, if nonzero, six fractional digits."""
    truncated = f"timestampadd(SECOND, unix_seconds({time_col}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    micros = f"pmod(unix_micros({time_col}), {MICROS_PER_SECOND})"
    fraction = f"if({micros} = 0, '', format_string('.%06d', {micros}))"
    return F.expr(f"replace(string({truncated}), ' ', 'T') || {fraction} || '+00:00'")


def add_days(day: date, days: int) -> date:
    """Add ``days`` to ``day``, clamping the result to the supported date range."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def is_in_days(column: str, days: Iterable[date] | None) -> Column:
    """Return whether a date column is in ``days``. ``None`` matches every row."""
    if days is None:
        return F.lit(True)
    literals = _date_literals(days)
    return F.expr(f"{column} IN ({literals})") if literals else F.lit(False)


def make_days_df(spark: SparkSession, days: Iterable[date], column: str) -> DataFrame:
    """Create a DataFrame with one row per distinct date."""
    array_expr = f"CAST(array({_date_literals(days)}) AS ARRAY<DATE>)"
    return spark.sql(f"SELECT explode({array_expr}) AS {column}")


def _date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(days)))
