"""Whole daily runs: every bank or coop table rebuilt in dependency order.

Each stage is written to a stored table under the run's store folder and read back
by the stages after it. Stored stages cut the lineage, so a lost executor costs one
stage's tasks rather than the whole chain, and each table can be inspected or
served on its own. The run returns one row per stored table with its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recaudo.operators.history import newer_than_target, scd2_backfill
from recaudo.plans import bank, coop
from recaudo.session import work_dir
from recaudo.sources.serving import reload_table
from recaudo.sources.tables import load

BANK_SERVING_DDL = (
    "NOMBRE_COMPLETO string, CEDULA string, DIRECCION string, CELULAR string, CORREO string, CRD string, "
    "VALOR_TOTAL_DEUDA decimal(18,2), SALDO_CAPITAL decimal(18,2), PAGO_MINIMO decimal(18,2), "
    "VALOR_NO_CUBIERTO decimal(18,2), DIAS_MORA bigint, TARJETA string, MARCA string, CALIFICACION string, "
    "TARJETA_DIG string, TIPO_OPERACION string, FECHA_CORTE bigint, BUCKET string, ESTADO_PRD string, EDAD bigint, "
    "FECHA_PAGO date, CAMPANIA string, ESTADO_CONVENIO double, TIME_STAMP date, NOMBRE string, APELLIDO string, "
    "RESPOND int, VALIDACION string, FECHA_PROCESO date")
BANK_SERVING_TABLE = "bank_current_serving"
COOP_SERVING_TABLE = "coop_current_serving"


class Store:
    """Stored tables of one run, all below one folder of shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.names = spark, root.rstrip("/"), []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def put(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        self.names.append(name)
        return self.spark.read.parquet(self.path(name))

    def summary(self) -> DataFrame:
        parts = [self.spark.read.parquet(self.path(n)).agg(F.count("*").alias("row_count"))
                 .select(F.lit(n).alias("table_name"), "row_count", F.lit(self.path(n)).alias("path"))
                 for n in self.names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def append_bank_ledger(spark: SparkSession, ledger_path: str, portfolio_df: DataFrame) -> DataFrame:
    """Append the portfolio rows dated after the stored ledger's latest TIME_STAMP (all when new)."""
    target = spark.read.parquet(ledger_path) if _exists(spark, ledger_path) else None
    fresh = newer_than_target(bank.ledger_rows(portfolio_df), target, "TIME_STAMP")
    fresh.write.mode("append").parquet(ledger_path)
    return spark.read.parquet(ledger_path)


def bank_serving_reload(spark: SparkSession, current: DataFrame, root: str,
                        table: str = BANK_SERVING_TABLE) -> DataFrame:
    """Publish the bank current table: the serving table's rows become exactly ``current``."""
    return reload_table(spark, current, table, StructType.fromDDL(BANK_SERVING_DDL), root)


def serving_reload_job(spark: SparkSession, root: str) -> DataFrame:
    return bank_serving_reload(spark, bank.current_job(spark, root), work_dir(spark, "bank_serving"))


def bank_daily_cycle(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load both bank feeds and rebuild ledger, history, current, fees, detail, KPIs and summaries."""
    s = Store(spark, store_root or work_dir(spark, "bank_daily_cycle"))
    s.put("bank_intents_typed", bank.intents_typed(load(spark, root, "bank_intents")))
    s.put("bank_messages_typed", bank.messages_typed(load(spark, root, "bank_messages")))
    col = s.put("bank_collections_clean", bank.clean_feed(load(spark, root, "bank_collection_feed"), False))
    agr = s.put("bank_agreements_clean", bank.agreements_clean_job(spark, root))
    port = s.put("bank_portfolio", bank.portfolio(col, agr, spark))
    ledger = append_bank_ledger(spark, s.path("bank_ledger"), port)
    s.names.append("bank_ledger")
    history = s.put("bank_history", scd2_backfill(bank.snapshot_rows(port), "CEDULA", "TIME_STAMP")
                    .select(*bank.PORTFOLIO_COLUMNS, "valid_from", "valid_to"))
    current = s.put("bank_current", bank.current_table(history, port))
    changes = s.put("bank_balance_changes", bank.balance_changes(ledger))
    s.put("bank_fees", bank.fees(changes))
    detail = s.put("bank_fee_detail", bank.fee_detail(history))
    raw_intents = load(spark, root, "bank_intents")
    s.put("bank_daily_kpis", bank.daily_kpis(detail, raw_intents))
    s.put("bank_debtor_summary", bank.debtor_summary(changes, raw_intents))
    s.put("bank_effective_collection", bank.effective_collection(changes, raw_intents))
    s.put("bank_contact_type", bank.contact_type(load(spark, root, "bank_messages"), raw_intents))
    s.put("bank_quality_checks", bank.quality_checks(col, agr, port, current))
    bank_serving_reload(spark, current, s.path("serving"))
    return s.summary()


def coop_daily_cycle(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load master and daily feed and rebuild base, history, ledger, current, marts, contacts and serving table."""
    s = Store(spark, store_root or work_dir(spark, "coop_daily_cycle"))
    master, daily = load(spark, root, "coop_master"), load(spark, root, "coop_daily_feed")
    base = s.put("coop_base", coop.base(master, daily))
    history = s.put("coop_history", coop.snapshot(base))
    s.put("coop_ledger", coop.ledger(base))
    current = s.put("coop_current", coop.current(history, base))
    amounts = s.put("coop_amounts_due", coop.amounts_due(current))
    contacts = s.put("coop_contact_list", coop.contact_list(current))
    coop.write_payloads(coop.contact_payloads(contacts), s.path("coop_contact_payloads_text"))
    s.put("coop_inferred_payments", coop.inferred_payments(history))
    s.put("coop_confirmed_payments", coop.confirmed_payments(history))
    intents = load(spark, root, "coop_intents")
    messages = load(spark, root, "message_tracking")
    s.put("coop_conversations", coop.conversations(intents, load(spark, root, "intent_catalog"), base))
    s.put("coop_payment_attribution", coop.payment_attribution(history, intents, messages))
    s.put("coop_quality_checks", coop.quality_checks(base, current, amounts, history))
    reload_table(spark, current, COOP_SERVING_TABLE, current.schema, s.path("serving"))
    return s.summary()


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)
