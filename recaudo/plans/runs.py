"""Stored daily runs: apply one portfolio delivery to tables kept between runs.

The batch jobs in ``bank`` and ``coop`` compute each table as it stands after every
delivery has been applied in date order. The functions here are the production
form: each call takes one delivery, reads the stored tables, and writes their next
state. Append-only tables (ledgers) are appended to, laid out by delivery day and
sorted by key inside each file; tables that change (history, current tables, fact
tables, customers, keys) are cut into buckets by key, of which a run rewrites only
those with changed rows. A failed run leaves a table as it was, and a replayed run
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.functions import cleaning as C
from recaudo.operators.history import newer_than_target, scd2_apply, upsert
from recaudo.operators.rows import greatest_first, top_per_key
from recaudo.plans import bank, coop
from recaudo.session import stored
from recaudo.sources.buckets import Bucketed
from recaudo.sources.versions import exists


def append_ledger(spark: SparkSession, path: str, rows: DataFrame, ts: str, key: str) -> DataFrame:
    """Append rows later than the ledger's latest ``ts``, one folder per UTC day, sorted by ``key``."""
    known = exists(spark, path)
    target = spark.read.parquet(path) if known else None
    fresh = newer_than_target(rows, target.drop("ledger_day") if target is not None else None, ts)
    fresh = fresh.withColumn("ledger_day", F.to_date(F.col(ts)))
    if not known and fresh.isEmpty():
        return fresh.drop("ledger_day")  # an empty partitioned folder could not be read back
    (fresh.repartitionByRange("ledger_day", key).sortWithinPartitions("ledger_day", key)
     .write.mode("append").partitionBy("ledger_day").parquet(path))
    return spark.read.parquet(path).drop("ledger_day")


def stored_tables(spark: SparkSession, store: str, names: list[str]) -> dict[str, DataFrame]:
    """The ledger and the newest versions of the named tables under ``store``, as they are."""
    tables = {name: Bucketed(spark, f"{store}/{name}", []).current() for name in names}
    return {"ledger": spark.read.parquet(f"{store}/ledger").drop("ledger_day"), **tables}


def is_outdated(history: DataFrame | None, delivery: DataFrame, ts: str) -> bool:
    """Whether ``delivery`` is older than the latest one in ``history``: two one-row aggregates."""
    if history is None:
        return False
    latest, = history.agg(F.max(ts)).first()
    newest, = delivery.agg(F.max(ts)).first()
    return latest is not None and newest is not None and newest < latest


# ----------------------------------------------------------------------------- bank

def bank_delivery_run(spark: SparkSession, store: str, collections_raw: DataFrame,
                      agreements_raw: DataFrame) -> dict[str, DataFrame]:
    """Apply one bank delivery (both feeds of one day) to the stored bank tables under ``store``.

    A delivery older than the latest one applied is a re-sent one and changes no table.
    """
    store = store.rstrip("/")
    col = bank.clean_feed(collections_raw, agreements=False)
    agr = bank.clean_feed(agreements_raw, agreements=True).withColumn(
        "ESTADO_CONVENIO", F.col("ESTADO_CONVENIO").cast("double"))
    port = stored(bank.portfolio(col, agr, spark))

    history_t = Bucketed(spark, f"{store}/history", ["CEDULA"])
    if is_outdated(history_t.current(), port, "TIME_STAMP"):
        return stored_tables(spark, store, ["history", "current", "fee_detail"])
    ledger = append_ledger(spark, f"{store}/ledger", bank.ledger_rows(port), "TIME_STAMP", "CEDULA")
    history = history_t.change(newer_than_target(bank.snapshot_rows(port), history_t.current(), "TIME_STAMP"),
                               lambda old, new: scd2_apply(old, new, "CEDULA", "TIME_STAMP"))

    current_t = Bucketed(spark, f"{store}/current", ["CEDULA"])
    previous = current_t.current()
    fresh = newer_than_target(history, previous, "TIME_STAMP")
    newest = top_per_key(fresh, ["CEDULA"], [F.col("TIME_STAMP").desc()] + greatest_first(bank.PORTFOLIO_COLUMNS))
    newest = newest.withColumn("RESPOND", bank._contactability(F.col("VALIDACION"))).select(*bank.CURRENT_COLUMNS)
    current = upsert(previous, newest, ["CEDULA"])
    # Debtors missing from today's delivery lose their agreement state, unless an id is missing.
    today = port.select(F.col("CEDULA").alias("__today")).distinct()
    any_null = port.agg(F.max(F.col("CEDULA").isNull().cast("int")).alias("__any_null"))
    current = (current.join(today, current["CEDULA"] == today["__today"], "left")
               .crossJoin(F.broadcast(any_null))
               .withColumn("ESTADO_CONVENIO", F.when(F.col("__today").isNull() & (F.col("__any_null") == 0),
                                                     F.lit(0.0)).otherwise(F.col("ESTADO_CONVENIO")))
               .select(*bank.CURRENT_COLUMNS))
    current = current_t.update(current)

    # A payment follows from a debtor's own earlier balances, so only delivered debtors' rows can be new.
    delivered = history.join(today, history["CEDULA"] == today["__today"], "left_semi")
    detail = Bucketed(spark, f"{store}/fee_detail", ["CEDULA", "TIME_STAMP"]).update(bank.fee_detail(delivered))
    return {"ledger": ledger, "history": history, "current": current, "fee_detail": detail}


# ----------------------------------------------------------------------------- coop

def coop_delivery_run(spark: SparkSession, store: str, master: DataFrame, delivery_raw: DataFrame,
                      run_ts: str) -> dict[str, DataFrame]:
    """Apply one coop delivery to the stored coop tables under ``store``.

    A delivery older than the latest one applied is a re-sent one and changes no table.
    """
    store = store.rstrip("/")
    base = stored(coop.base(master, delivery_raw))

    history_t = Bucketed(spark, f"{store}/history", ["UNIQUE_ID"])
    if is_outdated(history_t.current(), base, "TIME_STAMP"):
        return stored_tables(spark, store, ["history", "current", "customers", "keys"])
    ledger = append_ledger(spark, f"{store}/ledger", coop.ledger(base), "TIME_STAMP", "UNIQUE_ID")
    history = history_t.change(newer_than_target(coop.snapshot_rows(base), history_t.current(), "TIME_STAMP"),
                               lambda old, new: scd2_apply(old, new, "UNIQUE_ID", "TIME_STAMP"))

    current_t = Bucketed(spark, f"{store}/current", ["UNIQUE_ID"])
    previous = current_t.current()
    order = [F.col("RESPOND").desc_nulls_last(), F.col("TIME_STAMP").desc()] + greatest_first(coop.BASE_COLUMNS)
    candidates = top_per_key(history, ["UNIQUE_ID"], order).select(*coop.BASE_COLUMNS)
    fresh = newer_than_target(candidates, previous, "FECHA_PROCESO", inclusive=True)
    current = upsert(previous, fresh, ["UNIQUE_ID"])
    today = base.select(F.col("CEDULA").alias("__c"), F.col("TARJETA_DIG").cast("string").alias("__t")).distinct()
    present = (F.col("CEDULA") == F.col("__c")) & (F.col("TARJETA_DIG").cast("string") == F.col("__t"))
    gone = F.col("__c").isNull() | F.coalesce(F.col("RESPOND") == 0, F.lit(False))
    current = (current.join(today, present, "left")
               .withColumn("RESPOND", F.when(gone, F.lit(0)).otherwise(F.col("RESPOND")).cast("int"))
               .withColumn("CAMPANA", F.when(gone, F.lit(0)).otherwise(F.col("CAMPANA")).cast("long"))
               .select(*coop.BASE_COLUMNS))
    current = current_t.update(current)
    customers = Bucketed(spark, f"{store}/customers", ["tarjeta_dig_str"]).update(coop.customers(master, delivery_raw, run_ts))
    keys = Bucketed(spark, f"{store}/keys", ["CEDULA", "TARJETA_DIG"]).update(coop.keys(delivery_raw))
    return {"ledger": ledger, "history": history, "current": current, "customers": customers, "keys": keys}


def delivery_days(feed: DataFrame, ts: Column | None = None) -> list:
    """Distinct delivery days of a landing feed, ascending (a short list: one per delivery)."""
    day = ts if ts is not None else F.to_date(C.instant(F.col("TIME_STAMP")))
    return sorted(r[0] for r in feed.select(day.alias("d")).where("d IS NOT NULL").distinct().collect())
