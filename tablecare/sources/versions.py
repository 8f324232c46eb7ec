"""Databases in versions: readers see a new version all at once, and every earlier one stays readable.

A store is a folder with a ``catalogue``, to which each change adds one row
that names the folders of all tables.  Table folders are written first and
never changed afterwards, so a run that stops half-way leaves nothing that a
reader would see, and a reader keeps the version it opened.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.sources.tables import Tables

CATALOGUE = "number long, version int, folders map<string, array<string>>"


@dataclass(frozen=True)
class Version:
    """One version of a database: ``folders`` holds the places of each table's files in the store."""

    store: str
    version: int
    folders: dict[str, list[str]]

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(*[f"{self.store}/{folder}" for folder in self.folders[name]])

    def tables(self, spark: SparkSession) -> Tables:
        return {name: self.table(spark, name) for name in self.folders}


def _catalogue(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(CATALOGUE).parquet(f"{store}/catalogue")


def create_store(spark: SparkSession, store: str) -> None:
    """Start an empty store; fails if there is one already."""
    spark.createDataFrame([], CATALOGUE).coalesce(1).write.parquet(f"{store}/catalogue")


def _add(spark: SparkSession, store: str, version: int, folders: dict[str, list[str]]) -> None:
    """Make a version current.  Its row is one small file, which appears whole or not at all."""
    number = _catalogue(spark, store).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
    spark.createDataFrame([(number, version, folders)], CATALOGUE).coalesce(1).write.mode("append").parquet(f"{store}/catalogue")


def new_folder(name: str) -> str:
    """A folder for a table's files, relative to its store, that no other run uses."""
    return f"tables/{name}-{uuid.uuid4().hex}"


def publish_folders(spark: SparkSession, store: str, folders: dict[str, list[str]]) -> int:
    """Make tables that already lie in the store the new current version; returns its number."""
    version = _catalogue(spark, store).agg(F.coalesce(F.max("version"), F.lit(0))).first()[0] + 1
    _add(spark, store, version, folders)
    return version


def publish(spark: SparkSession, store: str, tables: Tables) -> int:
    """Store ``tables`` whole and then make them the current version; returns its number.

    One publisher at a time: of two that finish together, readers may see either.
    """
    folders = {}
    for name, df in tables.items():
        folders[name] = [new_folder(name)]
        df.write.parquet(f"{store}/{folders[name][0]}")
    return publish_folders(spark, store, folders)


def current(spark: SparkSession, store: str, version: int | None = None) -> Version:
    """The version that readers get now, or a given one."""
    rows = _catalogue(spark, store)
    found = (rows if version is None else rows.filter(F.col("version") == version)).orderBy(F.desc("number")).first()
    if found is None:
        raise LookupError(f"the store {store} has no {'version' if version is None else f'version {version}'}")
    return Version(store, found["version"], found["folders"])


def go_back(spark: SparkSession, store: str, version: int) -> None:
    """Make an earlier version current again."""
    _add(spark, store, version, current(spark, store, version).folders)
