"""Serving tables: catalog tables whose rows are replaced in one switch.

A reload writes the new rows, cast to the table's declared columns, to a fresh
folder and then points the table at it with ``ALTER TABLE ... SET LOCATION``. The
table itself is never dropped, readers see either the old rows or the new ones,
and a load that fails before the switch leaves the previous rows in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def reload_table(spark: SparkSession, rows: DataFrame, table: str, schema: StructType, root: str) -> DataFrame:
    """Replace every row of serving table ``table`` (created on first use) by ``rows``."""
    root = root.rstrip("/")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    if not spark.catalog.tableExists(table):
        empty = f"{root}/{uuid.uuid4().hex}"
        spark.createDataFrame([], schema).write.parquet(empty)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{empty}'")
    declared = spark.table(table).schema
    fresh = f"{root}/{uuid.uuid4().hex}"
    rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]).write.parquet(fresh)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{fresh}'")
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table)
