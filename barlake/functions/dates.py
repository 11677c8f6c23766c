"""Date helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

#: A day bound as sent by the dashboard: YYYY-MM-DD, optionally with a midnight time suffix.
DAY_BOUND_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?\z"
#: A series key of a vendor response: exactly YYYY-MM-DD.
DAY_KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def calendar_date(ts, zone: str = "UTC") -> Column:
    """Calendar date of an instant as seen in ``zone``.

    ``to_date`` on a timestamp uses the session time zone; this works on the
    instant's microseconds instead, so the result is the same in every session.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    if zone != "UTC":
        ts = F.from_utc_timestamp(ts, zone)
    day = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def valid_day_text(c, pattern: str = DAY_KEY_PATTERN) -> Column:
    """True when the text has the day layout of ``pattern`` and names a real date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(pattern) & F.substring(c, 1, 10).try_cast("date").isNotNull(),
                      F.lit(False))


def parse_day_bound(c) -> Column:
    """Date of a dashboard bound (YYYY-MM-DD with an optional T00:00:00); NULL if invalid."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(valid_day_text(c, DAY_BOUND_PATTERN), F.substring(c, 1, 10).try_cast("date"))


def midnight_in_zone(day_text, zone) -> Column:
    """Instant of midnight at the start of a YYYY-MM-DD day in a named time zone."""
    day_text = F.col(day_text) if isinstance(day_text, str) else day_text
    zone = F.col(zone) if isinstance(zone, str) else zone
    return F.try_make_timestamp(
        F.substring(day_text, 1, 4).cast("int"), F.substring(day_text, 6, 2).cast("int"),
        F.substring(day_text, 9, 2).cast("int"), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"),
        zone)


def utc_instant(value) -> Column:
    """A timestamp literal for a UTC instant given as ISO text or a datetime.

    Naive text or datetimes are read as UTC, never in the session or process zone.
    """
    import datetime as _dt

    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    micros = (value - _dt.datetime(1970, 1, 1)) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
