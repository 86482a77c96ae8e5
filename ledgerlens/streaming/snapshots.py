"""Structured Streaming over the snapshot feeds.

Both snapshot tables are read as file streams. One stateful streaming aggregation, keyed
by (book, snapshot_date, account_id), keeps each key's row count and current version (latest
``loaded_at``, ties to the larger balance, nulls lowest) in the checkpointed state store.
No watermark is set: late rows are never dropped, however late. Each micro-batch emits the
keys it changed (update mode); ``foreachBatch`` writes them to a key log, one folder per
batch id written with overwrite, so a batch replayed after a restart replaces its own folder
and nothing is counted twice. The latest entry of a key in the log is its full current
state, because the streaming aggregate is cumulative.

Per-batch hooks then refresh the derived tables (book totals, customer positions, debt
group alerts) for what the batch touched. For large state, configure the RocksDB state
store provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import DEPOSIT_SNAPSHOTS, LOAN_SNAPSHOTS
from ledgerlens.sources.sinks import write_date_partitions
from ledgerlens.sources.tables import conform

KEY_LOG_SCHEMA = ("book string, snapshot_date date, account_id bigint, rows bigint, "
                  "loaded_at timestamp, balance decimal(19,2), debt_group int, batch_id bigint")

BatchHook = Callable[[SparkSession, str, DataFrame, int], None]


def snapshot_stream(spark: SparkSession, deposit_path: str | None, loan_path: str | None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Both snapshot feeds as one stream with a ``book`` column (either may be omitted).

    A path is a landing folder of Parquet files, or a single Parquet file (its folder is
    then watched for files of that name only).
    """
    parts = []
    for book, path, schema in (("deposit", deposit_path, DEPOSIT_SNAPSHOTS),
                               ("loan", loan_path, LOAN_SNAPSHOTS)):
        if path is None:
            continue
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if [file.rpartition("/")[2] for file in spark.read.schema(schema).parquet(path).inputFiles()] == [
                path.rstrip("/").rpartition("/")[2]]:
            folder, _, name = path.rstrip("/").rpartition("/")
            reader, path = reader.option("pathGlobFilter", name), folder
        frame = conform(reader.parquet(path), f"{book}_snapshots")
        debt = F.col("debt_group") if book == "loan" else F.lit(None).cast("int")
        parts.append(frame.select(F.lit(book).alias("book"), "account_id", "snapshot_date",
                                  "balance", debt.alias("debt_group"), "loaded_at"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def key_states(stream: DataFrame) -> DataFrame:
    """Cumulative per-key state: rows received and the current version."""
    return stream.groupBy("book", "snapshot_date", "account_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.struct("loaded_at", "balance", "debt_group")).alias("current"))


def read_key_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each key's latest state from the key log."""
    log = spark.read.schema(KEY_LOG_SCHEMA).parquet(f"{state_dir}/keys")
    latest = log.groupBy("book", "snapshot_date", "account_id").agg(
        F.max(F.struct("batch_id", "rows", "loaded_at", "balance", "debt_group")).alias("s"))
    return latest.select("book", "snapshot_date", "account_id", "s.rows", "s.loaded_at",
                         "s.balance", "s.debt_group")


def run_snapshot_stream(spark: SparkSession, deposit_path: str | None, loan_path: str | None,
                        state_dir: str, hooks: Sequence[BatchHook] = (),
                        max_files_per_trigger: int | None = None) -> None:
    """Process every available snapshot row, then stop (``availableNow`` trigger).

    State and progress live under ``state_dir``; calling again resumes from the checkpoint
    and reads only files that arrived since.
    """
    def on_batch(updates: DataFrame, batch_id: int) -> None:
        keys = updates.select("book", "snapshot_date", "account_id", "rows",
                              "current.loaded_at", "current.balance", "current.debt_group",
                              F.lit(batch_id).cast("bigint").alias("batch_id"))
        written = f"{state_dir}/keys/batch={batch_id}"
        keys.write.mode("overwrite").parquet(written)
        # Read back, so that the hooks don't load the streaming state again.
        touched = spark.read.schema(KEY_LOG_SCHEMA).parquet(written).select("book", "snapshot_date", "account_id")
        for hook in hooks:
            hook(spark, state_dir, touched, batch_id)

    query = (key_states(snapshot_stream(spark, deposit_path, loan_path, max_files_per_trigger))
             .writeStream.outputMode("update")
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .foreachBatch(on_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# --- book totals ---------------------------------------------------------------------------

def snapshot_totals(keys: DataFrame) -> DataFrame:
    """Per (book, snapshot_date): rows received, distinct accounts and the balance of
    current versions (nulls as 0)."""
    return keys.groupBy("book", "snapshot_date").agg(
        F.sum("rows").cast("bigint").alias("rows_received"),
        F.count(F.lit(1)).alias("accounts"),
        F.sum(F.coalesce("balance", F.lit(0))).cast("decimal(29,2)").alias("balance"))


def refresh_totals(spark: SparkSession, state_dir: str, touched: DataFrame, batch_id: int) -> None:
    """Rewrite the totals of the month ends a batch touched."""
    dates = [r[0] for r in touched.select("snapshot_date").distinct().collect()]
    keys = read_key_log(spark, state_dir).filter(F.col("snapshot_date").isin(*dates))
    write_date_partitions(snapshot_totals(keys).checkpoint(eager=True),
                          f"{state_dir}/totals", "snapshot_date")


def read_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    return (spark.read.schema("book string, rows_received bigint, accounts bigint, "
                              "balance decimal(29,2), snapshot_date date")
            .parquet(f"{state_dir}/totals")
            .select("book", "snapshot_date", "rows_received", "accounts", "balance"))


# --- customer positions --------------------------------------------------------------------

# The positions table is partitioned by a hash bucket of the customer id, so a micro-batch
# that leaves both books' latest month ends in place rewrites only the buckets of the
# customers whose accounts it touched.
POSITION_BUCKETS = 64


def position_bucket(col: str = "customer_id"):
    return F.pmod(F.xxhash64(col), F.lit(POSITION_BUCKETS)).cast("int")


def latest_dates(keys: DataFrame) -> dict[str, object]:
    """Each book's latest snapshot date in the key state (two values)."""
    return {r["book"]: r["latest"] for r in
            keys.groupBy("book").agg(F.max("snapshot_date").alias("latest")).collect()}


def _at_latest(dates: dict[str, object]):
    condition = F.lit(False)
    for book, day in dates.items():
        condition = condition | ((F.col("book") == book) & (F.col("snapshot_date") == F.lit(day)))
    return condition


def customer_positions(keys: DataFrame, owners: DataFrame, dates: dict[str, object] | None = None,
                       buckets: list[int] | None = None) -> DataFrame:
    """Per customer owning a current row at a book's latest date: both books' latest dates
    and the customer's balances there. ``owners`` holds (book, account_id, customer_id).
    With ``buckets``, only customers of those position buckets."""
    dates = latest_dates(keys) if dates is None else dates
    at_latest = keys.filter(_at_latest(dates)).select("book", "account_id", "balance")
    owned = at_latest.join(owners, ["book", "account_id"])
    if buckets is not None:
        owned = owned.filter(position_bucket().isin(*buckets))
    per_customer = owned.groupBy("customer_id").agg(*[
        F.coalesce(F.sum(F.when(F.col("book") == b, F.coalesce("balance", F.lit(0)))), F.lit(0))
        .cast("decimal(29,2)").alias(f"{b}_balance") for b in ("deposit", "loan")])
    return per_customer.select(
        "customer_id",
        F.lit(dates.get("deposit")).cast("date").alias("deposit_date"), "deposit_balance",
        F.lit(dates.get("loan")).cast("date").alias("loan_date"), "loan_balance")


def _stored_latest(spark: SparkSession, state_dir: str) -> dict[str, object]:
    try:
        rows = spark.read.schema("book string, latest date").parquet(f"{state_dir}/positions_latest").collect()
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return {}
        raise
    return {r["book"]: r["latest"] for r in rows}


def position_hook(owners: DataFrame) -> BatchHook:
    """Upsert the positions of the customers a batch changed.

    If the batch moved a book's latest month end, every customer's position moves and all
    buckets are rewritten; otherwise only the buckets of customers owning an account the
    batch touched at a latest month end are recomputed and replaced (dynamic partition
    overwrite). The latest dates used are stored after the write, so a replayed batch
    recomputes from the same state.
    """
    def hook(spark: SparkSession, state_dir: str, touched: DataFrame, batch_id: int) -> None:
        keys = read_key_log(spark, state_dir)
        dates = latest_dates(keys)
        target = f"{state_dir}/positions"
        if dates != _stored_latest(spark, state_dir):
            buckets = None
        else:
            changed = touched.filter(_at_latest(dates)).join(owners, ["book", "account_id"])
            buckets = sorted(r[0] for r in changed.select(position_bucket()).distinct().collect())
            if not buckets:
                return
        positions = (customer_positions(keys, owners, dates, buckets)
                     .withColumn("bucket", position_bucket()).checkpoint(eager=True))
        if buckets is None:
            positions.write.mode("overwrite").partitionBy("bucket").parquet(target)
        else:
            write_date_partitions(positions, target, "bucket")
        (spark.createDataFrame(list(dates.items()), "book string, latest date")
         .write.mode("overwrite").parquet(f"{state_dir}/positions_latest"))
    return hook


def read_positions(spark: SparkSession, state_dir: str) -> DataFrame:
    return (spark.read.schema("customer_id bigint, deposit_date date, deposit_balance decimal(29,2), "
                              "loan_date date, loan_balance decimal(29,2), bucket int")
            .parquet(f"{state_dir}/positions")
            .select("customer_id", "deposit_date", "deposit_balance", "loan_date", "loan_balance"))


# --- debt group alerts ---------------------------------------------------------------------

def debt_group_alerts(keys: DataFrame, loan_owners: DataFrame) -> DataFrame:
    """One alert per loan account with a current non-performing row: its first such date,
    that row's group and balance, and the owner when the account has exactly one."""
    npl = keys.filter((F.col("book") == "loan") & F.col("debt_group").isin(3, 4, 5))
    first = npl.groupBy("account_id").agg(
        F.min(F.struct("snapshot_date", "debt_group", "balance")).alias("f"))
    owner = loan_owners.groupBy("account_id").agg(
        F.when(F.countDistinct("customer_id") == 1, F.max("customer_id")).alias("customer_id"))
    return first.join(owner, "account_id", "left").select(
        "account_id", F.col("f.snapshot_date").alias("first_npl_date"),
        F.col("f.debt_group").alias("debt_group"), F.col("f.balance").alias("balance"),
        "customer_id")


ALERT_SCHEMA = ("account_id bigint, first_npl_date date, debt_group int, balance decimal(19,2), "
                "customer_id bigint, withdrawn boolean, batch_id bigint")
ALERT_FIELDS = ("first_npl_date", "debt_group", "balance", "customer_id")


def alert_hook(loan_owners: DataFrame) -> BatchHook:
    """Write new, changed and withdrawn alerts of the loan accounts that a batch touched to the
    alert sink, one folder per batch id. An alert that stays as it was is not repeated; one that
    disappears (restated below group 3) gets a withdrawal row."""
    def hook(spark: SparkSession, state_dir: str, touched: DataFrame, batch_id: int) -> None:
        accounts = touched.filter(F.col("book") == "loan").select("account_id").distinct()
        keys = read_key_log(spark, state_dir).join(accounts, "account_id", "left_semi")
        now = F.struct(*ALERT_FIELDS)
        alerts = debt_group_alerts(keys, loan_owners).select("account_id", now.alias("now"))
        before = _live_alerts(spark, state_dir, batch_id).select("account_id", now.alias("before"))
        changed = accounts.join(alerts, "account_id", "left").join(before, "account_id", "left").filter(
            ~F.col("now").eqNullSafe(F.col("before")))
        changed.select("account_id", "now.*", F.col("now").isNull().alias("withdrawn"),
                       F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode("overwrite").parquet(
            f"{state_dir}/alerts/batch={batch_id}")
    return hook


def _live_alerts(spark: SparkSession, state_dir: str, before_batch: int) -> DataFrame:
    """The alerts that stood before a batch; none before the first."""
    try:
        return read_alerts(spark, state_dir, before_batch)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], ALERT_SCHEMA)
        raise


def read_alerts(spark: SparkSession, state_dir: str, before_batch: int | None = None) -> DataFrame:
    """The live alerts: each account's latest alert-sink entry, withdrawals removed."""
    sink = spark.read.schema(ALERT_SCHEMA).parquet(f"{state_dir}/alerts")
    if before_batch is not None:
        sink = sink.filter(F.col("batch_id") < before_batch)
    latest = sink.groupBy("account_id").agg(F.max(F.struct(
        "batch_id", "withdrawn", "first_npl_date", "debt_group", "balance", "customer_id")).alias("a"))
    return latest.filter(~F.col("a.withdrawn")).select(
        "account_id", "a.first_npl_date", "a.debt_group", "a.balance", "a.customer_id")
