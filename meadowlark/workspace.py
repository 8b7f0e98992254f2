"""Where jobs keep the tables, checkpoints and files they write.

A job never invents a machine-local folder. The cluster names a shared folder in
``spark.checkpoint.dir`` (or through ``SparkContext.setCheckpointDir``); every run takes a fresh
sub-folder of it and a uniquely named database located inside that sub-folder. Tables written by
the run are therefore managed tables of that database and live on the shared file system, and
nothing of an earlier run is touched or removed.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder is configured: set spark.checkpoint.dir "
            "(or call SparkContext.setCheckpointDir) to a folder all executors can reach."
        )
    return root.rstrip("/")


def _slug(label: str) -> str:
    return re.sub(r"[^a-z0-9_]", "_", label.lower())


@dataclass(frozen=True)
class Workspace:
    """A run's own folder and database."""

    root: str
    database: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def new_workspace(spark: SparkSession, label: str, root: str | None = None) -> Workspace:
    """Create a fresh folder and a database located in it for one run of a job."""
    run_id = uuid.uuid4().hex[:12]
    base = (root or checkpoint_root(spark)).rstrip("/")
    folder = f"{base}/meadowlark/{_slug(label)}-{run_id}"
    database = f"ml_{_slug(label)}_{run_id}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/warehouse'")
    return Workspace(root=folder, database=database)


def table_path(tables_dir: str, name: str) -> str:
    """Path of an input table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def named_workspace(spark: SparkSession, name: str, root: str | None = None) -> Workspace:
    """The stable workspace of a deployment: the same folder and database on every run, so tables,
    stream checkpoints and applied-load logs carry over from one scheduled run to the next."""
    base = (root or checkpoint_root(spark)).rstrip("/")
    folder = f"{base}/meadowlark/deployments/{_slug(name)}"
    database = f"ml_{_slug(name)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/warehouse'")
    return Workspace(root=folder, database=database)


def written_once(df: DataFrame) -> DataFrame:
    """``df`` stored under the shared checkpoint folder and read from there: every later use sees the same rows in
    the same place, also after an executor is lost."""
    path = f"{checkpoint_root(df.sparkSession)}/meadowlark/written-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
