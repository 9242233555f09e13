"""Scalar column expressions used by the ledger and the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_literal(as_of: _dt.date) -> Column:
    """The run date as a DATE literal, so every row and report share one value."""
    return F.lit(as_of).cast("date")


def midnight_literal(as_of: _dt.date) -> Column:
    """Midnight of the run date as a TIMESTAMP_NTZ literal (no time-zone shift)."""
    return F.lit(as_of).cast("date").cast("timestamp_ntz")


def truncate_to_date(col: Column | str) -> Column:
    """Calendar date of a timestamp, dropping the time of day."""
    return F.to_date(_c(col))


def age_in_days(col: Column | str, as_of: _dt.date) -> Column:
    """Calendar days from the date of ``col`` to ``as_of``; time of day is ignored."""
    return F.datediff(date_literal(as_of), F.to_date(_c(col))).cast("int")


def format_report_date(col: Column | str) -> Column:
    """A date as zero-padded month-day-year text; null stays null."""
    return F.date_format(_c(col), "MM-dd-yyyy")


def short_invoice_id(col: Column | str, config: Config = DEFAULT_CONFIG) -> Column:
    """The id forwarded for payment: a fixed character slice of the full invoice id.

    Counts characters, not bytes, and gives '' when the id is shorter than the start.
    """
    return F.substring(_c(col), config.forwarded_id_start, config.forwarded_id_length)


def file_info(file_name: Column | str, isa: Column | str) -> Column:
    """``Filename: <file> - ISA: <isa>``; null when either part is null."""
    return F.concat(F.lit("Filename: "), _c(file_name), F.lit(" - ISA: "), _c(isa))


def received_flag(file_name: Column | str) -> Column:
    """'YES' when the message's file name is present (even ''), else 'NO'."""
    return F.when(_c(file_name).isNotNull(), F.lit("YES")).otherwise(F.lit("NO"))


def blank_if_null(col: Column | str) -> Column:
    """The value, or '' when it is null. No trimming."""
    return F.coalesce(_c(col), F.lit(""))


def _remove_ci(text: Column, marker: str) -> Column:
    """Remove every occurrence of ``marker`` from ``text``, ignoring case."""
    pattern = "(?i)" + "".join("\\" + ch if not ch.isalnum() else ch for ch in marker)
    return F.regexp_replace(text, F.lit(pattern), F.lit(""))


def booking_key(tag: Column | str, config: Config = DEFAULT_CONFIG) -> Column:
    """Booking key of an accepted payer booking tag.

    When the tag contains the accept marker in any case, the key is the tag with every such
    occurrence removed; otherwise, including a null tag, it is ''.
    """
    t = _c(tag)
    marker = config.booking_marker
    hit = F.instr(F.lower(t), marker.lower()) > 0
    return F.when(hit, _remove_ci(t, marker)).otherwise(F.lit(""))


def matches_prefix(col: Column | str, prefixes: tuple[str, ...]) -> Column:
    """True when the text starts with one of ``prefixes``, ignoring case; no trimming.

    Null text gives null.
    """
    low = F.lower(_c(col))
    out = None
    for p in prefixes:
        cond = low.startswith(p.lower())
        out = cond if out is None else (out | cond)
    return out if out is not None else F.lit(False)
