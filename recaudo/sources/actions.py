"""Load rows into a catalog table by one of three actions.

``INSERT_INTO`` appends and creates a missing table. ``TRUNCATE`` replaces all rows but keeps the declared columns, so
it needs a table. ``DROP`` replaces the table with its columns. New rows that replace old ones go to a fresh folder
before the table is pointed at it: a load that fails leaves the old rows, and no file is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ACTIONS = ("INSERT_INTO", "TRUNCATE", "DROP")


def _as_declared(rows: DataFrame, declared: StructType) -> DataFrame:
    """``rows`` with the declared columns and types; columns that they lack are NULL."""
    unknown = set(rows.columns) - set(declared.names)
    if unknown:
        raise ValueError(f"the table has no column {', '.join(sorted(unknown))}")
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in declared])


def load_table(rows: DataFrame, table: str, action: str, root: str) -> DataFrame:
    """Load ``rows`` into ``table``, whose files lie below ``root``, and return the table.

    Fails for any other action, for ``TRUNCATE`` without a table, for a column that a kept table doesn't declare, and
    for ``DROP`` of a managed table, as Spark would delete its files.
    """
    if action not in ACTIONS:
        raise ValueError(f"unknown load action {action!r}; expected one of {ACTIONS}")
    spark, fresh = rows.sparkSession, f"{root.rstrip('/')}/{uuid.uuid4().hex}"
    known = spark.catalog.tableExists(table)
    if action == "TRUNCATE" and not known:
        raise ValueError(f"table {table} doesn't exist, so its rows can't be replaced")
    if known and action != "DROP":
        rows = _as_declared(rows, spark.table(table).schema)
        if action == "INSERT_INTO":
            rows.write.insertInto(table)
        else:
            rows.write.parquet(fresh)
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{fresh}'")
        spark.catalog.refreshTable(table)
        return spark.table(table)
    if known and spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} is a managed table; only tables with their own folder can be replaced")
    rows.write.parquet(fresh)
    if known:
        spark.sql(f"DROP TABLE {table}")
    return spark.catalog.createTable(table, path=fresh, source="parquet", schema=rows.schema)
