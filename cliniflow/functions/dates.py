"""Date and time parsing for exported text.

All parsers are total: text that does not fit the expected form gives NULL instead of failing the
job (ANSI mode raises on bad casts, so the ``try_*`` functions are used throughout).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cliniflow.functions.common import as_col

# Spreadsheet day serials count days from this date ('43846' is 2020-01-16).
SERIAL_EPOCH = _dt.date(1899, 12, 30)
# Text with only digits and fewer characters than this is read as a day serial.
SERIAL_MAX_CHARS = 10

# Timestamp layout of the published slide inventory.
INVENTORY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Layouts of the tissue export's collection date: ISO date-time, or day, English month, year.
TISSUE_TIMESTAMP_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss", "d MMM yyyy")


def yyyymmdd_date(c) -> Column:
    """Eight digits read as ``yyyyMMdd``; NULL for anything else or an impossible date."""
    c = as_col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def iso_date(c) -> Column:
    """Text written ``yyyy-MM-dd`` read as a date; NULL for anything else or an impossible date."""
    c = as_col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def leading_date(c) -> Column:
    """The date that text begins with: ``yyyy-MM-dd``, ``dd-MMM-yyyy`` or ``dd MMM yyyy``.

    Months are English in any case; whatever follows the date is ignored.
    """
    head = F.substring(as_col(c), 1, 11)
    named = F.when(head.rlike(r"^[0-9]{2}([- ])[A-Za-z]{3}\1[0-9]{4}"),
                   F.try_to_date(F.translate(head, " ", "-"), "dd-MMM-yyyy"))
    return F.coalesce(iso_date(F.substring(head, 1, 10)), named)


def written_date(c) -> Column:
    """Text written ``yyyy-MM-dd``, with or without ``HH:mm``, or ``dd-MMM-yyyy`` as a date."""
    c = as_col(c)
    whole = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2})?|[0-9]{2}-[A-Za-z]{3}-[0-9]{4})$"
    return F.when(c.rlike(whole), leading_date(c))


def file_date_token(file_name) -> Column:
    """Snapshot token of a file name: text after the last ``_`` up to the first ``.`` after it.

    ``RX40917_CLAB_LABLINK_20221230.csv`` -> ``20221230``. NULL when the name has no ``_``.
    """
    name = as_col(file_name)
    tail = F.substring_index(name, "_", -1)
    return F.when(F.instr(name, "_") > 0, F.substring_index(tail, ".", 1))


def file_token_date(file_name) -> Column:
    """The snapshot token of a file name read as a date."""
    return yyyymmdd_date(file_date_token(file_name))


def date_at(c, start: int, length: int = 8) -> Column:
    """Characters ``start``..``start+length-1`` (1-based) read as ``yyyyMMdd``."""
    return yyyymmdd_date(F.substring(as_col(c), start, length))


def try_timestamp_ntz(c, fmt: str) -> Column:
    """Parse text with one layout into a zone-less timestamp, NULL when it does not fit.

    The text is parsed straight to a zone-less value, so the session time zone cannot move it
    (parsing to an instant and casting back would shift times inside a daylight-saving gap).
    The strict parser only runs on text the lenient one accepts.
    """
    c = as_col(c)
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(),
                  F.to_timestamp_ntz(c, F.lit(fmt)))


def first_timestamp_ntz(c, formats) -> Column:
    """The first layout of ``formats`` that parses the text, as a zone-less timestamp."""
    return F.coalesce(*[try_timestamp_ntz(c, f) for f in formats])


def serial_or_timestamp(c, fmt: str = INVENTORY_TIMESTAMP_FORMAT) -> Column:
    """Repair a mixed scan-date column.

    Text of digits only with fewer than ten characters is a day serial counted from 1899-12-30 at
    midnight, NULL when that day is after the year 9999; other text is read with ``fmt``; anything
    else, empty text included, is NULL.
    """
    c = as_col(c)
    is_serial = c.rlike(r"^[0-9]+$") & (F.length(c) < SERIAL_MAX_CHARS)
    days = c.try_cast("int")
    last = (_dt.date(9999, 12, 31) - SERIAL_EPOCH).days
    serial_day = F.date_add(F.lit(SERIAL_EPOCH), F.when(days <= last, days))
    return F.when(is_serial, serial_day.cast("timestamp_ntz")).otherwise(try_timestamp_ntz(c, fmt))


_EPOCH_DAY = _dt.date(1970, 1, 1)


def utc_date(c) -> Column:
    """Calendar date in UTC of an instant (``TimestampType``), whatever the session zone.

    Computed from epoch seconds, so no zone conversion (and no daylight-saving edge) is involved.
    """
    days = F.floor(F.unix_seconds(as_col(c)) / F.lit(86400)).cast("int")
    return F.date_add(F.lit(_EPOCH_DAY), days)


def days_between(start_date, end_date) -> Column:
    """Whole days from ``start_date`` to ``end_date`` (negative when the start is later)."""
    return F.datediff(as_col(end_date), as_col(start_date))


def format_epoch(seconds, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch seconds (file times) as text in the session zone, e.g. ``yyyyMMdd`` for a day tag."""
    return F.date_format(F.timestamp_seconds(as_col(seconds)), fmt)


def date_text(c) -> Column:
    """A date or timestamp as ISO text (``yyyy-MM-dd`` / ``yyyy-MM-dd HH:mm:ss``), NULL kept."""
    return as_col(c).cast("string")
