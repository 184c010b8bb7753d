"""Resolve the relational database (JDBC or SQLite) that a job uses."""

from __future__ import annotations

import os
import re
from pathlib import Path

from pyspark.sql import SparkSession

from closebook.session import SHARED_FOLDER_SETTING, is_local
from closebook.sources.jdbc import JdbcDatabase
from closebook.sources.sqlite import SqliteDatabase
from closebook.sources.warehouse import Warehouse

DATABASE_SETTING = "spark.closebook.database"

Database = JdbcDatabase | SqliteDatabase


def open_database(address: str) -> Database:
    """Return the database for a JDBC URL or a SQLite file path."""
    if address.startswith("jdbc:"):
        return JdbcDatabase(address)
    path = _resolve_local_path(address)
    if path is None:
        raise ValueError(
            f"SQLite needs a mounted folder; set {DATABASE_SETTING} to a JDBC URL"
        )
    return SqliteDatabase(path)


def default_database(warehouse: Warehouse) -> Database:
    """Return the session's configured database, defaulting to a SQLite file in the warehouse.

    On a cluster, a SQLite file must be in the shared folder, and file locks must work across tasks.
    The default warehouse is in that folder, whether it was set via config or `setCheckpointDir`.
    """
    spark = warehouse.spark
    address = spark.conf.get(DATABASE_SETTING, None)
    database = open_database(address or f"{warehouse.root}/database.sqlite")
    if isinstance(database, JdbcDatabase) or is_local(spark):
        return database
    in_default_warehouse = warehouse.has_default_root and not address
    is_shared = in_default_warehouse or _in_shared_folder(spark, database.path)
    if is_shared and database.locks_out_tasks(spark):
        return database
    raise ValueError(
        f"on a cluster, SQLite needs a file under {SHARED_FOLDER_SETTING}, mounted with working "
        f"locks; otherwise set {DATABASE_SETTING} to a JDBC URL"
    )


def _in_shared_folder(spark: SparkSession, path: str) -> bool:
    shared_uri = spark.conf.get(SHARED_FOLDER_SETTING, None)
    folder = _resolve_local_path(shared_uri) if shared_uri else None
    return folder is not None and Path(path).is_relative_to(folder)


def _resolve_local_path(address: str) -> str | None:
    """Return the absolute local path for `address`, or None if it is a remote storage URI."""
    path = re.sub(r"^file:(//)?", "", address)
    return None if re.match(r"\w+:/", path) else os.path.abspath(path)
