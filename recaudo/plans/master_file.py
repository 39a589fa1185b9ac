"""Load the newest delivered coop master file into the typed master table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.functions import cleaning as C
from recaudo.session import work_dir
from recaudo.sources.landing import csv_fields, latest_fetch
from recaudo.sources.tables import load

COLUMNS = {"cedula": "bigint", "tarjeta_dig": "bigint", "celular": "string", "nombre": "string", "apellido": "string",
           "edad": "double", "campana": "double"}
LOAD_MODES = {"TRUNCATE": "overwrite", "DROP": "overwrite", "INSERT_INTO": "append"}


def typed(text: Column, kind: str) -> Column:
    """Numbers without outer spaces, NULL for other text; strings as written."""
    if kind == "bigint":
        return C.whole_number(text)
    if kind == "double":
        number = F.trim(text)
        return F.when(number.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), number.try_cast("double"))
    return text


def load_master_file(files: DataFrame, store: str, contains: str = "maestro", action: str = "TRUNCATE") -> int:
    """Load the latest file named like ``contains`` into ``store``/master; returns the table's row count.

    The file's lines replace ``store``/raw and are kept for its day below ``store``/backup. Lines with more
    fields than the header go to ``store``/quarantine; shorter ones are filled up with NULL. ``action`` says
    whether the rows replace those of the table (TRUNCATE, DROP) or join them (INSERT_INTO).
    """
    if action not in LOAD_MODES:
        raise ValueError(f"unknown load action {action!r}; expected one of {list(LOAD_MODES)}")
    spark, store = files.sparkSession, store.rstrip("/")
    latest_fetch(files, contains).write.mode("overwrite").parquet(f"{store}/raw")
    lines = spark.read.parquet(f"{store}/raw")
    first = lines.agg(F.min(F.struct("line_no", "line", "modified_at")).alias("first")).select(
        "first.line_no", csv_fields(F.col("first.line")).alias("names"),
        F.to_date("first.modified_at").cast("string").alias("day")).first()
    if first["names"] is None:
        raise ValueError(f"the latest file named like {contains!r} has no header")
    lines.write.mode("overwrite").parquet(f"{store}/backup/day={first['day']}")

    names = [(name or "").strip().lower() for name in first["names"]]
    rows = lines.where(F.col("line_no") > first["line_no"]).withColumn("fields", csv_fields(F.col("line")))
    too_long = F.size("fields") > len(names)
    rows.where(too_long).select("line_no", "line").write.mode("overwrite").parquet(f"{store}/quarantine")
    rows.where(~too_long).select(*[
        (typed(F.get("fields", F.lit(names.index(name))), kind) if name in names else F.lit(None)).cast(kind).alias(name)
        for name, kind in COLUMNS.items()]).write.mode(LOAD_MODES[action]).parquet(f"{store}/master")
    return spark.read.parquet(f"{store}/master").count()


def master_file_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The master table after loading the newest master file that landed below ``root``."""
    store = work_dir(spark, "coop_master_file")
    print(f"coop master: {load_master_file(load(spark, root, 'landing_files'), store)} rows")
    return spark.read.parquet(f"{store}/master")
