"""Reading the vault tables with their declared schemas.

A vault location is a folder holding one Parquet dataset per table, named
``v_documents.parquet``, ``v_transitions.parquet`` and so on (each either a single file or a
folder of part files). Columns are bound by name regardless of case and cast to the declared
Spark types, so an extract whose writer spelled ``DocumentID`` or stored ``deleted`` as a
smallint still loads the same way. A missing table or column fails at load time rather
than deep inside a report.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from vaultlens.sources.workspace import file_system

_BIGINT = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TS = TimestampNTZType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Declared schema of each vault table: ids are BIGINT except status and variable ids,
# numbers, levels and flags are INT, times are wall-clock TIMESTAMP_NTZ.
SCHEMAS: dict[str, StructType] = {
    "v_documents": _schema(
        ("document_id", _BIGINT), ("filename", _TEXT), ("status_id", _INT), ("deleted", _INT)
    ),
    "v_transitions": _schema(
        ("document_id", _BIGINT), ("transition_nr", _INT), ("ts", _TS), ("user_id", _BIGINT)
    ),
    "v_statuses": _schema(("status_id", _INT), ("name", _TEXT), ("enabled", _INT)),
    "v_doc_folders": _schema(("document_id", _BIGINT), ("folder_id", _BIGINT)),
    "v_folders": _schema(
        ("folder_id", _BIGINT), ("name", _TEXT), ("deleted", _INT), ("parent_id", _BIGINT)
    ),
    "v_folder_tree": _schema(("ancestor_id", _BIGINT), ("folder_id", _BIGINT), ("level", _INT)),
    "v_variables": _schema(("variable_id", _INT), ("name", _TEXT)),
    "v_user_revs": _schema(("document_id", _BIGINT), ("ts", _TS)),
    "v_revisions": _schema(
        ("document_id", _BIGINT), ("rev_nr", _INT), ("user_id", _BIGINT), ("comment", _TEXT)
    ),
    "v_users": _schema(("user_id", _BIGINT), ("login", _TEXT), ("full_name", _TEXT)),
    "v_variable_values": _schema(
        ("variable_id", _INT), ("document_id", _BIGINT), ("rev_nr", _INT), ("value", _TEXT)
    ),
    "v_move_statuses": _schema(("document_id", _BIGINT), ("transition_nr", _INT), ("status_id", _INT)),
    "v_rev_users": _schema(("document_id", _BIGINT), ("ts", _TS), ("user_id", _BIGINT)),
}

# Tables that only some extracts hold: the state entered at each move, and who made each dated revision.
OPTIONAL_TABLES = ("v_move_statuses", "v_rev_users")
TABLES: tuple[str, ...] = tuple(name for name in SCHEMAS if name not in OPTIONAL_TABLES)


class VaultSchemaError(ValueError):
    """A vault table or one of its declared columns is missing."""


def bind_columns(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, matching names case-insensitively.

    Extra columns are dropped, declared ones are cast to their declared type; a missing
    column raises :class:`VaultSchemaError`.
    """
    schema = SCHEMAS[table]
    by_lower: dict[str, str] = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise VaultSchemaError(f"{table}: missing column(s) {', '.join(missing)}")
    return df.select(
        [F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def table_path(location: str, table: str) -> str:
    """Path of ``table`` under a vault location."""
    return f"{location.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one vault table from ``location`` with its declared schema."""
    path = table_path(location, table)
    try:
        return bind_columns(spark.read.parquet(path), table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise VaultSchemaError(f"{table}: no table at {path}") from error


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read one vault table registered in the session catalog under ``database``."""
    name = f"{database}.{table}" if database else table
    if not spark.catalog.tableExists(name):
        raise VaultSchemaError(f"{table}: no table {name} in the catalog")
    return bind_columns(spark.table(name), table)


@dataclass
class Vault:
    """The vault tables as DataFrames, loaded on first use.

    ``loader`` maps a table name (``v_documents`` ...) to a DataFrame; :func:`load_vault`
    and :func:`load_catalog_vault` build one over Parquet folders or catalog tables, and
    :meth:`from_frames` wraps DataFrames a caller already has.
    """

    loader: object
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "Vault":
        bound = {name: bind_columns(df, name) for name, df in frames.items()}

        def load(name: str) -> DataFrame:
            if name not in bound:
                raise VaultSchemaError(f"{name}: table not supplied")
            return bound[name]

        return cls(load)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.loader(name)
        return self._cache[name]

    def replace(self, **frames: DataFrame) -> "Vault":
        """A vault sharing this one's tables except those given by short name."""
        overrides = {f"v_{short}": df for short, df in frames.items()}

        def load(name: str) -> DataFrame:
            return overrides[name] if name in overrides else self.table(name)

        return Vault(load)

    documents = property(lambda self: self.table("v_documents"))
    transitions = property(lambda self: self.table("v_transitions"))
    statuses = property(lambda self: self.table("v_statuses"))
    doc_folders = property(lambda self: self.table("v_doc_folders"))
    folders = property(lambda self: self.table("v_folders"))
    folder_tree = property(lambda self: self.table("v_folder_tree"))
    variables = property(lambda self: self.table("v_variables"))
    user_revs = property(lambda self: self.table("v_user_revs"))
    revisions = property(lambda self: self.table("v_revisions"))
    users = property(lambda self: self.table("v_users"))
    variable_values = property(lambda self: self.table("v_variable_values"))
    move_statuses = property(lambda self: self.table("v_move_statuses"))
    rev_users = property(lambda self: self.table("v_rev_users"))


def load_vault(spark: SparkSession, location: str) -> Vault:
    """A :class:`Vault` over the Parquet tables in ``location``."""
    return Vault(lambda name: read_table(spark, location, name))


def load_catalog_vault(spark: SparkSession, database: str = "") -> Vault:
    """A :class:`Vault` over tables of the session catalog."""
    return Vault(lambda name: read_catalog_table(spark, database, name))


def stream_table(
    spark: SparkSession, location: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a vault table as an append-only stream of Parquet files.

    ``location/table.parquet`` may be a folder that receives new part files, or a single
    file. The stream carries the declared schema, bound like :func:`read_table`.
    """
    path = table_path(location, table)
    source_schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(source_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files, place = file_system(spark, path)
    if files.getFileStatus(place).isFile():
        # a single-file table: stream its folder, filtered to that one file name
        parent, name = path.rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(parent)
    else:
        stream = reader.parquet(path)
    return bind_columns(stream, table)


def table_bytes(spark: SparkSession, location: str, table: str) -> int:
    """The size of a vault table's files."""
    files, place = file_system(spark, table_path(location, table))
    return files.getContentSummary(place).getLength()


def row_counts(vault: Vault, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """One row per table with the number of rows it holds, repeated rows included."""
    parts = [
        vault.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in tables
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

