"""Shared fixtures: one local Spark session, the test-data folders and small hand-built sources."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

import settlewatch
from settlewatch.schemas import SOURCE_SCHEMAS
from settlewatch.sources import sources_from_frames

# Python workers import the package from the folder that holds it.
ROOT = str(Path(settlewatch.__file__).parents[1])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

AS_OF = dt.date(2024, 3, 20)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="settlewatch-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("settlewatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_dir(tmp_path) -> str:
    return str(tmp_path)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(value: str | float | None) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


def make_sources(spark: SparkSession, **tables: list[dict]):
    """Sources from small row dictionaries; missing tables and columns are empty or null."""
    frames = {}
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        frames[name] = spark.createDataFrame(data, schema)
    return sources_from_frames(frames)


def invoice(**kw) -> dict:
    """The default invoice: open, 100.0000 EUR, due 2024-03-10."""
    row = {
        "invoice_id": "INV0001" + "0000000000000001",
        "invoice_key": "K1",
        "carrier": "CAR1",
        "status": "Open",
        "due_at": ts("2024-03-10 00:00:00"),
        "amount": money(100),
        "currency": "EUR",
    }
    row.update(kw)
    return row


INV = invoice()["invoice_id"]


def request(**kw) -> dict:
    """The default payment request of the default invoice, created 2024-03-01."""
    row = {
        "feed_id": 1,
        "invoice_id": INV,
        "file_name": "810_1",
        "file_created_at": ts("2024-03-01 08:00:00"),
        "isa": "101",
        "transaction_key": "K1",
        "request_currency": "EUR",
    }
    row.update(kw)
    return row


def post(**kw) -> dict:
    row = {
        "feed_id": 1,
        "invoice_id": INV,
        "file_name": "824A_1",
        "file_created_at": ts("2024-03-05 08:00:00"),
        "isa": "111",
        "result_type": "Accept",
        "error_message": None,
    }
    row.update(kw)
    return row


def close(**kw) -> dict:
    row = {
        "feed_id": 1,
        "invoice_id": INV,
        "file_name": "824B_1",
        "file_created_at": ts("2024-03-08 08:00:00"),
        "isa": "222",
        "check_number": "CHK1",
        "paid_amount": money(100),
        "paid_currency": "EUR",
    }
    row.update(kw)
    return row


def override(**kw) -> dict:
    row = {
        "invoice_id": INV,
        "issue_category": "No 824A OR 824B Received",
        "owner_override": "Customer",
        "review_remarks": "checked",
        "reviewed_by": "reviewer1",
        "reviewed_at": ts("2024-03-15 10:00:00"),
    }
    row.update(kw)
    return row
