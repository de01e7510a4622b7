"""Strict parsing of the zoneless log time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _part(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).cast("int")


def parse_datetime(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with a real calendar date and time as TIMESTAMP_NTZ, else null."""
    ts = F.try_make_timestamp_ntz(
        _part(c, 1, 4), _part(c, 6, 2), _part(c, 9, 2), _part(c, 12, 2), _part(c, 15, 2), _part(c, 18, 2)
    )
    return F.when(c.rlike(DATETIME_PATTERN), ts)


def parse_date(c: Column) -> Column:
    """``yyyy-MM-dd`` with a real calendar date as DATE, else null."""
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def leading_date(c: Column) -> Column:
    """The date written in the first 10 characters, or null."""
    return parse_date(F.substring(c, 1, 10))


def format_datetime(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
