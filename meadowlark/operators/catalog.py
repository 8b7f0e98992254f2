"""Catalog work: schemas (namespaces), table listings, views, annotated tables, cached lookups and
table profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.operators.aggregates import row_count
from meadowlark.operators.sinks import json_records


def resolve_schema_name(custom: str | None, default: str) -> str:
    """A configured custom schema name, trimmed and used as is; otherwise the default schema."""
    return default if custom is None else custom.strip()


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a schema (database) if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def namespace_publish(spark: SparkSession, df: DataFrame, alias: str, custom_schema: str | None,
                      default_schema: str, location: str | None = None) -> str:
    """Publish ``df`` as ``<schema>.<alias>`` (replacing it) and return the qualified name."""
    schema = resolve_schema_name(custom_schema, default_schema)
    create_schema(spark, schema, location)
    name = f"`{schema}`.`{alias}`"
    df.write.mode("overwrite").saveAsTable(name)
    return name


def list_tables(spark: SparkSession, namespace: str, include_temporary: bool = False) -> DataFrame:
    """Tables of a namespace as a relation (``namespace``, ``table_name``, ``is_temporary``).

    ``SHOW TABLES`` also lists the session's temporary views; they are left out unless asked for.
    """
    shown = spark.sql(f"SHOW TABLES IN `{namespace}`").select(
        F.col("namespace"), F.col("tableName").alias("table_name"), F.col("isTemporary").alias("is_temporary")
    )
    return shown if include_temporary else shown.where(~F.col("is_temporary"))


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def temp_view_sql(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)


def view_model(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Create or replace a persistent view; it is re-evaluated on every read."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


def create_annotated_table(spark: SparkSession, name: str, schema: str, comment: str,
                           properties: Mapping[str, str], partition_by: Sequence[str] = (),
                           fmt: str = "parquet") -> None:
    """Create an empty table with a comment and properties (for example a quality tier), ready for
    a batch write or a stream to append to. An existing table is left as it is."""
    props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {fmt}{parts} "
        f"COMMENT '{_sql_text(comment)}' TBLPROPERTIES ({props})"
    )


def replace_annotated_table(spark: SparkSession, df: DataFrame, name: str, comment: str,
                            properties: Mapping[str, str], fmt: str = "parquet") -> None:
    """Replace a table with the rows of ``df``, storing a comment and properties with it."""
    props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} USING {fmt} COMMENT '{_sql_text(comment)}' TBLPROPERTIES ({props}) "
        f"AS SELECT * FROM {{source}}",
        source=df,
    )


def table_annotations(spark: SparkSession, names: Sequence[str], property_key: str) -> DataFrame:
    """One row per table: ``table_name``, its ``comment`` and the value of ``property_key``.

    Comments and properties are catalog metadata, read per table on the driver.
    """
    rows = []
    for name in names:
        comment = spark.catalog.getTable(name).description
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        rows.append((name.split(".")[-1], comment, props.get(property_key)))
    return spark.createDataFrame(rows, f"table_name STRING, comment STRING, {property_key} STRING")


def table_profile(tables: Mapping[str, DataFrame], spark: SparkSession) -> DataFrame:
    """One row per column of each table: name, simple SQL type name in lower case and 1-based position."""
    rows = [
        (table, field.name, field.dataType.simpleString().lower(), position)
        for table, df in tables.items()
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, data_type STRING, ordinal INT")


class CachedLookup:
    """A relation materialized once in executor memory and served to repeated requests.

    ``refresh`` drops the cached copy and materializes the current rows again. A lost executor only
    costs recomputation of its cached blocks from the relation's lineage.
    """

    def __init__(self, build):
        self._build = build
        self._df: DataFrame | None = None

    def get(self) -> DataFrame:
        if self._df is None:
            df = self._build().cache()
            df.count()
            self._df = df
        return self._df

    def refresh(self) -> DataFrame:
        if self._df is not None:
            self._df.unpersist()
            self._df = None
        return self.get()

    def summary(self) -> DataFrame:
        """``n`` rows and ``has_data``."""
        return row_count(self.get())

    def export_json(self) -> DataFrame:
        """Each row as one JSON object, NULL fields kept."""
        return json_records(self.get())


def _sql_text(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
