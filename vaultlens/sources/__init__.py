"""Vault table sources and report sinks."""

from vaultlens.sources.vault import (
    SCHEMAS,
    TABLES,
    Vault,
    VaultSchemaError,
    bind_columns,
    load_catalog_vault,
    load_vault,
    read_table,
    row_counts,
    stream_table,
)
from vaultlens.sources.workspace import checkpoint_root, materialize, work_path

__all__ = [
    "SCHEMAS",
    "TABLES",
    "Vault",
    "VaultSchemaError",
    "bind_columns",
    "checkpoint_root",
    "load_catalog_vault",
    "load_vault",
    "materialize",
    "read_table",
    "row_counts",
    "stream_table",
    "work_path",
]
