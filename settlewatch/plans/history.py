"""What was stuck on earlier days, rebuilt from what was known when each day began.

Messages and statuses are turned into intervals of whole days: from the first day that began with a
message known (``known_from``) to the day on which a later one had taken its place (``known_until``,
exclusive, null while none has). Looking up any number of report days then takes the same few joins on
``invoice_id``. Of an invoice's messages of one day only the latest can ever count, so the others are
dropped before the shuffle, and an invoice resent thousands of times leaves at most one per day.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, Config
from ..functions.canonical import canonical_spellings, canonicalize
from ..functions.rules import issue_category
from ..functions.scalars import date_literal, midnight_literal
from ..operators.joins import attach_errors
from ..operators.latest import latest_per_key
from ..operators.updates import drop_in_grace
from ..schemas import MONEY
from ..sources.scan import Sources

INTERVAL = ("invoice_id", "known_from", "known_until")
INVOICE_FIELDS = ("invoice_id", "carrier", "currency", "amount", "due_at")
CLOSED_STATUS = "Closed"
#: Invoices whose days and messages meet in one task, about.
INVOICES_PER_TASK = 50_000


def _day_after(time: str) -> Column:
    """The first day that begins after ``time``."""
    return F.date_add(F.to_date(time), 1)


def _holds(day: Column) -> Column:
    """Whether ``day`` lies in a row's interval."""
    return (F.col("known_from") <= day) & (F.col("known_until").isNull() | (day < F.col("known_until")))


def _presence(column: str) -> Column:
    """'' for any value and null for null, where only presence matters."""
    return F.when(F.col(column).isNotNull(), F.lit(""))


def _tasks(invoices: DataFrame) -> int | None:
    """How many tasks to deal invoices over, or None if the usual number will do.

    A task sorts and sums up every message and day of its invoices, so its memory would grow with their number.
    """
    tasks = invoices.count() // INVOICES_PER_TASK + 1
    return tasks if tasks > int(invoices.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def _dealt(rows: DataFrame, tasks: int | None) -> DataFrame:
    """``rows`` by invoice over ``tasks`` tasks, if given."""
    return rows.repartition(tasks, "invoice_id") if tasks else rows


def message_intervals(feed: DataFrame, keys: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Messages that were the latest known of their ``keys`` group on some day, with the interval of these days.

    The latest is the one with the highest feed id among those created before the day began. Copies of one id
    stay. Messages without invoice or creation time are never known.
    """
    known = feed.where(F.col("invoice_id").isNotNull() & F.col("file_created_at").isNotNull())
    daily = latest_per_key(known.withColumn("known_from", _day_after("file_created_at")), [*keys, "known_from"])
    higher_ids = (
        Window.partitionBy(*keys).orderBy(F.col("feed_id").desc()).rangeBetween(Window.unboundedPreceding, -1)
    )
    ranged = _dealt(daily, tasks).withColumn("known_until", F.min("known_from").over(higher_ids))
    return ranged.where(_holds(F.col("known_from")))


def open_intervals(changes: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """The days that began with an invoice's last status change saying Open."""
    known = changes.where(F.col("invoice_id").isNotNull() & F.col("changed_at").isNotNull())
    known = known.withColumn("known_from", _day_after("changed_at"))
    last_of_day = Window.partitionBy("invoice_id", "known_from").orderBy(
        F.col("changed_at").desc(), F.col("change_id").desc(), F.col("status")
    )
    daily = known.withColumn("_place", F.row_number().over(last_of_day)).where("_place = 1")
    following = F.lead("known_from").over(Window.partitionBy("invoice_id").orderBy("known_from"))
    status = canonicalize("status", canonical_spellings(config)["invoices.status"])
    return daily.withColumn("known_until", following).where(status == config.open_status).select(*INTERVAL)


def _post_intervals(posts: DataFrame, config: Config, tasks: int | None) -> DataFrame:
    """Distinct 824A states of each invoice. A reject ends when any other result type is known."""
    ranged = message_intervals(posts, ["invoice_id", "result_type"], tasks)
    rejected = F.coalesce(F.col("result_type") == config.reject, F.lit(False))
    overruled = F.min(F.when(~rejected, F.col("known_from"))).over(Window.partitionBy("invoice_id"))
    until = F.when(rejected, F.least("known_until", "_overruled")).otherwise(F.col("known_until"))
    return (
        ranged.withColumn("_overruled", overruled)
        .withColumn("known_until", until)
        .where(_holds(F.col("known_from")))
        .select(*INTERVAL, _presence("file_name").alias("post_file"), "result_type")
        .distinct()
    )


def _close_intervals(closes: DataFrame, errors: DataFrame, tasks: int | None) -> DataFrame:
    """Distinct 824B states of each invoice: whether a file is there, and whether it has an error."""
    ranged = message_intervals(closes, ["invoice_id", "check_number"], tasks)
    failed = errors.select("invoice_id", "file_name", _presence("error_message").alias("error_message")).distinct()
    return (
        attach_errors(ranged, failed)
        .select(*INTERVAL, _presence("file_name").alias("close_file"), F.col("error_message").alias("close_error"))
        .distinct()
    )


def _as_known(days: DataFrame, intervals: DataFrame, how: str) -> DataFrame:
    """Rows of ``days`` with what held for their invoice when their report day began."""
    held = intervals.withColumnRenamed("invoice_id", "_invoice")
    same = (F.col("invoice_id") == F.col("_invoice")) & _holds(F.col("report_day"))
    return days.join(held, same, how).drop("_invoice", "known_from", "known_until")


def stuck_on(sources: Sources, days: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Where each invoice of ``days`` was stuck when its ``report_day`` began; no row if it wasn't.

    ``days`` holds invoices (INVOICE_FIELDS) with days on which they were open and past due. Added are
    issue category and ages of the ledger rows that the stuck-invoice summary counts on that day, without overrides.
    """
    tasks = _tasks(sources.invoices)
    requests = message_intervals(sources.payment_requests, ["invoice_id"], tasks)
    requests = requests.select(*INTERVAL, F.to_date("file_created_at").alias("_forwarded_on")).distinct()
    aged = (
        _as_known(_dealt(days, tasks), requests, "inner")
        .withColumn("days_since_forwarded", F.datediff("report_day", "_forwarded_on"))
        .where(F.col("days_since_forwarded") > config.report_age_days)
    )
    answered = _as_known(aged, _post_intervals(sources.post_confirmations, config, tasks), "left")
    answered = _as_known(answered, _close_intervals(sources.close_confirmations, sources.payment_errors, tasks), "left")
    states = [F.col(c) for c in ("post_file", "result_type", "close_file", "close_error")]
    rows = answered.select(
        *days.columns,
        issue_category(*states, config).alias("issue_category"),
        F.datediff("report_day", F.to_date("due_at")).alias("days_past_due"),
        "days_since_forwarded",
    )
    return drop_in_grace(rows, config)


def _open_days(
    sources: Sources, changes: DataFrame, report_days: Sequence[_dt.date], config: Config
) -> DataFrame:
    """Invoices with each of ``report_days`` on which they were known to be open and past due."""
    wanted = F.array(*map(date_literal, report_days))
    late_and_open = F.filter(wanted, lambda day: _holds(day) & (F.to_date("due_at") < day))
    late = sources.invoices.where(F.col("due_at") < midnight_literal(max(report_days))).select(*INVOICE_FIELDS)
    return late.join(open_intervals(changes, config), "invoice_id").select(
        *INVOICE_FIELDS, F.explode(late_and_open).alias("report_day")
    )


def backlog_history(
    sources: Sources, changes: DataFrame, as_of: _dt.date, weeks: int = 26, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Stuck invoices and their amount per currency and issue category, on ``as_of`` and weekly before it.

    An invoice counts once in each of its categories, with its amount.
    """
    report_days = [as_of - _dt.timedelta(weeks=w) for w in range(weeks)]
    group = ("report_day", "currency", "issue_category")
    return (
        stuck_on(sources, _open_days(sources, changes, report_days, config), config)
        .groupBy(*group, "invoice_id")
        .agg(F.max("amount").alias("amount"))
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum("amount").cast(MONEY).alias("invoice_amount"))
    )


def closing_days(changes: DataFrame, as_of: _dt.date) -> DataFrame:
    """Invoices whose last status before ``as_of`` is Closed, with the day since which it has been: ``closed_on``.

    Changes are summed up per invoice and day first, so that no invoice's whole history meets in one task.
    """
    known = changes.where(F.col("invoice_id").isNotNull() & (F.col("changed_at") < midnight_literal(as_of)))
    closed = F.coalesce(canonicalize("status", (CLOSED_STATUS,)) == CLOSED_STATUS, F.lit(False))
    place = F.struct("changed_at", "change_id")
    daily = known.groupBy("invoice_id", F.to_date("changed_at").alias("_day")).agg(
        F.max(F.when(closed, place)).alias("_closed"), F.max(F.when(~closed, place)).alias("_other")
    )
    last_other = F.max("_other").over(Window.partitionBy("invoice_id"))
    final_run = F.col("_last_other").isNull() | (F.col("_closed") > F.col("_last_other"))
    return (
        daily.withColumn("_last_other", last_other)
        .where(F.col("_closed").isNotNull() & final_run)
        .groupBy("invoice_id")
        .agg(F.min("_day").alias("closed_on"))
    )


def resolved_stuck_invoices(
    sources: Sources, changes: DataFrame, as_of: _dt.date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Closed invoices that were stuck when their closing day began: where, and how late they were by then."""
    closed = closing_days(changes, as_of).withColumnRenamed("closed_on", "report_day")
    late = F.to_date("due_at") < F.col("report_day")
    days = sources.invoices.select(*INVOICE_FIELDS).join(closed, "invoice_id").where(late)
    stuck = stuck_on(sources, _as_known(days, open_intervals(changes, config), "inner"), config)
    fields = ("carrier", "currency", "amount", F.col("report_day").alias("closed_on"))
    return stuck.groupBy("invoice_id", "issue_category", *fields).agg(
        F.min("days_past_due").alias("days_past_due"), F.min("days_since_forwarded").alias("days_since_forwarded")
    )


def report_changes(
    sources: Sources, changes: DataFrame, as_of: _dt.date, since: _dt.date, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Invoices newly stuck on ``as_of``, stuck elsewhere than on ``since``, or no longer stuck, and why."""
    if since >= as_of:
        raise ValueError(f"since ({since}) must be earlier than as_of ({as_of})")

    def categories(day: _dt.date) -> Column:
        """Distinct categories on ``day``, ascending, null last."""
        on_day = F.col("report_day") == date_literal(day)
        unnamed = F.coalesce(F.bool_or(on_day & F.col("issue_category").isNull()), F.lit(False))
        named = F.array_sort(F.collect_set(F.when(on_day, F.col("issue_category"))))
        return F.when(unnamed, F.concat(named, F.array(F.lit(None).cast("string")))).otherwise(named)

    stuck = stuck_on(sources, _open_days(sources, changes, [since, as_of], config), config)
    compared = stuck.groupBy("invoice_id", "carrier", "currency", "amount").agg(
        categories(since).alias("categories_before"), categories(as_of).alias("categories_after")
    )
    still_open = open_intervals(changes, config).where(_holds(date_literal(as_of)))
    change = (
        F.when(F.size("categories_before") == 0, "new")
        .when(F.size("categories_after") > 0, "moved")
        .when(F.col("_open").isNull(), "no longer open")
        .otherwise("sent again")
    )
    return (
        compared.where(~F.col("categories_before").eqNullSafe(F.col("categories_after")))
        .join(still_open.select("invoice_id", F.lit(True).alias("_open")), "invoice_id", "left")
        .select(
            "invoice_id", "carrier", "currency", "amount", change.alias("change"), "categories_before", "categories_after"
        )
    )
