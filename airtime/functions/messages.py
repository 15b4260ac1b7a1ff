"""Audit log rows in the format the broadcast log keeps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def logged(logged_at: dt.datetime) -> Column:
    return F.date_format(F.lit(logged_at).cast("timestamp_ntz"), LOG_TIME_FORMAT)


def added_message(ht: str = "ht", at: str = "at", channel: str = "channel") -> Column:
    return F.concat(F.lit("*** "), F.col(ht), F.lit(" vs "), F.col(at), F.lit(" on "), F.col(channel), F.lit(" added."))


def postponed_message(ht: str = "ht", at: str = "at") -> Column:
    return F.concat(F.lit("*** "), F.col(ht), F.lit(" vs "), F.col(at), F.lit(" is postponed. ***"))


def not_found_message(ht: str = "ht", at: str = "at", channel: str = "channel", code: Column | None = None) -> Column:
    """``code`` is the error code of each row, ``T`` unless given."""
    code = F.lit("T") if code is None else code
    return F.concat(
        F.lit("*** "), F.col(ht), F.lit(" vs "), F.col(at), F.lit(" on "), F.col(channel),
        F.lit(" cannot be found. Error Code: "), code, F.lit(" ***"),
    )
