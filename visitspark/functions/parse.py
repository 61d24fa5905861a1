"""Parsers for the text numbers of the external report and the session date.

All parsers are null-safe column expressions; malformed text gives null (or
the documented default) instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Plain decimal numbers; a cast alone also takes NaN, Infinity and type suffixes such as 12d.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def plain_number(text: Column) -> Column:
    """A decimal number text as a double, white space around it aside; anything else gives null."""
    return F.when(F.trim(text).rlike(NUMBER_TEXT), text.try_cast("double"))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_client_id(client_id: str | Column) -> Column:
    """Visit id from ``<number>.<visitId>``: the text after the only ``.``.

    Null unless the text holds exactly one ``.`` followed by ASCII digits that
    fit a long (``'123.456'`` gives 456; ``'123'`` and ``'1.2.3'`` give null).
    """
    c = _col(client_id)
    parts = F.split(c, r"\.", -1)
    rest = F.get(parts, 1)
    return F.when((F.size(parts) == 2) & rest.rlike(r"^[0-9]+\z"), rest.try_cast("long"))


def parse_currency(text: str | Column) -> Column:
    """``$1,234.50`` to 1234.5; null or unreadable text gives 0.0."""
    return F.coalesce(plain_number(F.translate(_col(text), "$,", "")), F.lit(0.0))


def parse_duration_minutes(text: str | Column) -> Column:
    """``HH:MM:SS`` to whole minutes ``60*HH + MM`` (seconds dropped); ``0`` gives 0."""
    c = _col(text)
    parts = F.split(c, ":", -1)
    hours = F.get(parts, 0).try_cast("long")
    minutes = F.get(parts, 1).try_cast("long")
    return (F.when(c == F.lit("0"), F.lit(0).cast("long"))
            .when(c.rlike(r"^[0-9]+:[0-9]+:[0-9]+\z"), F.try_add(F.try_multiply(hours, F.lit(60)), minutes)))


def parse_percent(text: str | Column) -> Column:
    """``12.50%`` to 12.5 (kept on the 0-100 scale); unreadable gives null."""
    return plain_number(F.translate(_col(text), "%", ""))


def parse_long(text: str | Column) -> Column:
    """Integer text to a long; anything else gives null."""
    return _col(text).try_cast("long")


def parse_compact_date(text: str | Column) -> Column:
    """``yyyyMMdd`` text to a date; null when it is not a valid calendar day."""
    c = _col(text)
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))
