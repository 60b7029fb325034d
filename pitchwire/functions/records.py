"""Small record-level expressions of the post model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_len(arr: Column) -> Column:
    """Length of a list column, 0 for null."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


def field_or_default(value: Column, default: str | None) -> Column:
    """A field, or ``default`` when it is null (null stays null without one)."""
    return value if default is None else F.coalesce(value, F.lit(default))


def namespace_id(src: str, native: Column) -> Column:
    """``<src>_<native id>``, the id of a post or comment in the shared model."""
    return F.concat(F.lit(f"{src}_"), native.cast("string"))


def native_id(ns_id: Column) -> Column:
    """The text after the last underscore of a namespaced id."""
    return F.substring_index(ns_id, "_", -1)


def status_id(native: Column) -> Column:
    """A native id of the microblog as a number; null for anything but digits, and
    for numbers beyond 64 bits."""
    return F.when(native.rlike(r"\A[0-9]+\z"), native.try_cast("bigint"))


def day_start(date: str) -> Column:
    """Midnight UTC of a ``dd/MM/yyyy`` date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(F.to_date(F.lit(date), "dd/MM/yyyy")).cast("bigint") * 86_400)


def year_before(instant: Column) -> Column:
    """The same instant of the calendar year before."""
    return instant - F.expr("INTERVAL 1 YEAR")


EMPTY_COMMENTS = "array<struct<id:string,body:string,type:string>>"


def empty_comments() -> Column:
    return F.array().cast(EMPTY_COMMENTS)
