"""Reading the eleven source tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, Config
from ..functions.canonical import canonical_spellings, canonicalize
from ..schemas import SOURCE_SCHEMAS, STORED_SCHEMAS


class SourceSchemaError(ValueError):
    """A source lacks a declared column or stores it in a type that cannot be read as declared."""


def table_path(location: str, name: str) -> str:
    """Where table ``name`` lives under ``location``: one Parquet file or folder per table."""
    return f"{location.rstrip('/')}/{name}.parquet"


def _readable(stored: T.DataType, declared: T.DataType) -> bool:
    """Whether a stored type converts to the declared one without loss of meaning."""
    if stored == declared:
        return True
    if isinstance(declared, T.LongType):
        return isinstance(stored, (T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(declared, T.DecimalType):
        if isinstance(stored, T.DecimalType):
            return stored.scale <= declared.scale and (
                stored.precision - stored.scale <= declared.precision - declared.scale
            )
        return isinstance(stored, (T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(stored, (T.TimestampType, T.DateType))
    if isinstance(declared, T.StringType):
        return isinstance(stored, T.StringType)
    return False


def conform_source(df: DataFrame, schema: T.StructType, name: str = "source") -> DataFrame:
    """Select the declared columns in declared order and types, failing on any mismatch."""
    stored = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        have = stored.get(field.name.lower())
        if have is None:
            raise SourceSchemaError(f"{name}: missing column {field.name}")
        if not _readable(have.dataType, field.dataType):
            raise SourceSchemaError(
                f"{name}: column {field.name} is {have.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        if have.dataType == field.dataType and have.name == field.name:
            cols.append(field.name)
        else:
            cols.append(F.col(have.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def stored_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Table ``name`` as stored: of a catalog schema called ``location``, else of a folder."""
    if "/" not in location and spark.catalog.databaseExists(location):
        return spark.table(f"`{location}`.`{name}`")
    return spark.read.parquet(table_path(location, name))


def stored_path(spark: SparkSession, location: str, name: str) -> str:
    """Where the files of table ``name`` lie: below a folder, or where a catalog schema keeps them."""
    if "/" not in location and spark.catalog.databaseExists(location):
        details = spark.sql(f"DESCRIBE TABLE EXTENDED `{location}`.`{name}`")
        return details.where("col_name = 'Location'").head()["data_type"]
    return table_path(location, name)


def scan_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Every stored row of one source table with its declared column names and types.

    ``location`` is a folder or a catalog schema. No filtering, trimming, canonicalization or
    deduplication. Column pruning and filters applied later still reach the Parquet scan.
    """
    return conform_source(stored_table(spark, location, name), STORED_SCHEMAS[name], name)


@dataclass(frozen=True)
class Sources:
    """The eleven inputs of one run, typed and with coded values in canonical spelling.

    ``invoices.status`` keeps its stored value; the scope filter compares it canonically.
    """

    invoices: DataFrame
    payment_requests: DataFrame
    post_confirmations: DataFrame
    close_confirmations: DataFrame
    payment_errors: DataFrame
    review_overrides: DataFrame
    invoice_ext: DataFrame
    invoice_master: DataFrame
    payer_details: DataFrame
    freight_bills: DataFrame
    cost_allocations: DataFrame


def canonical_sources(raw: dict[str, DataFrame], config: Config = DEFAULT_CONFIG) -> Sources:
    """Apply the canonical mapping to the coded columns of already-typed source frames."""
    spell = canonical_spellings(config)
    out = dict(raw)
    out["post_confirmations"] = raw["post_confirmations"].withColumn(
        "result_type",
        canonicalize("result_type", spell["post_confirmations.result_type"]),
    )
    out["invoice_master"] = raw["invoice_master"].withColumn(
        "env_type", canonicalize("env_type", spell["invoice_master.env_type"])
    )
    out["review_overrides"] = raw["review_overrides"].withColumns(
        {
            "issue_category": canonicalize(
                "issue_category", spell["review_overrides.issue_category"]
            ),
            "owner_override": canonicalize(
                "owner_override", spell["review_overrides.owner_override"]
            ),
        }
    )
    return Sources(**{name: out[name] for name in SOURCE_SCHEMAS})


def read_sources(
    spark: SparkSession, location: str, config: Config = DEFAULT_CONFIG
) -> Sources:
    """Read all eleven sources under ``location`` with declared schemas, canonically coded."""
    raw = {name: scan_source(spark, location, name) for name in SOURCE_SCHEMAS}
    return canonical_sources(raw, config)


def sources_from_frames(
    frames: dict[str, DataFrame], config: Config = DEFAULT_CONFIG
) -> Sources:
    """Build ``Sources`` from in-memory or streamed frames, checked against the declared schemas."""
    raw = {
        name: conform_source(frames[name], schema, name) for name, schema in SOURCE_SCHEMAS.items()
    }
    return canonical_sources(raw, config)
