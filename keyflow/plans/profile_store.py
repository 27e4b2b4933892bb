"""The stored profile table: batch upserts and a log-structured streaming table.

A batch upsert reads version N of the table and writes version N + 1 whole
(``<table>/version=N``), then adds a pointer to it, so readers always
see a complete version and a repeated upsert rewrites the same version.

The streaming form keeps a base plus one delta per micro-batch that holds
only the profiles the batch touched, and folds deltas into a new base every
so many batches (see :func:`start_merge_stream`).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.records import is_bad
from keyflow.operators.asof import LOCATION_SIDE, USER_SIDE
from keyflow.operators.decode import META
from keyflow.operators.merge import merge_profiles
from keyflow.plans.live import GOOD, classify_topics, quarantine_rows, stage_classified
from keyflow.schemas import LOCATIONS_TOPIC, USER_FIELDS, USERS_TOPIC
from keyflow.session import run_folder
from keyflow.streaming.records_once import new_records

PROFILE_COLUMNS = ("id", *USER_FIELDS[1:], "user_locations", "updated_at")


def version_path(table: str, version: int) -> str:
    return f"{table}/version={version}"


def head_version(spark: SparkSession, table: str) -> int | None:
    """Number of the newest complete version, or None for a new table."""
    try:
        return spark.read.parquet(f"{table}/heads").agg(F.max("version")).first()[0]
    except AnalysisException:
        return None


def write_version(spark: SparkSession, df: DataFrame, table: str, version: int) -> None:
    """Write a whole version, then its pointer; earlier pointers are never touched."""
    df.select(*PROFILE_COLUMNS).write.mode("overwrite").parquet(version_path(table, version))
    pointer = spark.createDataFrame([(version,)], "version long").coalesce(1)
    pointer.write.mode("overwrite").parquet(f"{table}/heads/head={version}")


def read_version(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    v = head_version(spark, table) if version is None else version
    return spark.read.parquet(version_path(table, v))


def decode_once(spark: SparkSession, env: DataFrame, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """Good users and locations of one combined envelope frame, copies kept.

    Every payload is parsed once; the result is written, and the bad records go to
    the folder ``quarantine``, each once.
    """
    rows = classify_topics(env.where(F.col("topic") == USERS_TOPIC), env.where(F.col("topic") == LOCATIONS_TOPIC))
    raw = {c: F.when(is_bad(), F.col(c)) for c in ("old_key", "value_text", "raw")}  # only quarantine needs the payload
    staged = stage_classified(rows.drop("route").withColumns(raw), f"{run_folder(spark, 'merge')}/classified")
    quarantine_rows(staged).dropDuplicates(["topic", "partition", "offset"]).write.mode("overwrite").parquet(quarantine)
    good = staged.where(F.col("status") == GOOD)
    return (
        good.where(F.col("side") == USER_SIDE).select(*META, "key", "user.*"),
        good.where(F.col("side") == LOCATION_SIDE).select(*META, "key", "loc.*"),
    )


def merge_into(
    spark: SparkSession,
    env: DataFrame,
    table: str,
    quarantine: str,
    from_version: int,
    base: DataFrame | None = None,
) -> int:
    """Merge decoded records of ``env`` into ``version=from_version``; returns the new version.

    ``base`` supplies that version's rows when they are not stored under
    ``table`` (the first merge of a table kept elsewhere).
    """
    users, locs = decode_once(spark, env, f"{quarantine}/version={from_version + 1}")
    current = base if base is not None else read_version(spark, table, from_version)
    merged = merge_profiles(current, users, locs)
    write_version(spark, merged, table, from_version + 1)
    return from_version + 1


def merge_batch(
    spark: SparkSession, store: DataFrame, users_env: DataFrame, locs_env: DataFrame, folder: str
) -> DataFrame:
    """Upsert ``store`` with both topics; writes the table and quarantine under ``folder``.

    A new table starts from ``store`` as it is (no copy); a table that
    already has versions under ``folder`` is merged from its head.
    """
    table = f"{folder}/profile_store"
    head = head_version(spark, table)
    env = users_env.unionByName(locs_env)
    if head is None:
        v = merge_into(spark, env, table, f"{folder}/quarantine", 0, base=store)
    else:
        v = merge_into(spark, env, table, f"{folder}/quarantine", head)
    return read_version(spark, table, v)


def _ids_log(spark: SparkSession, folder: str) -> list[int]:
    try:
        return sorted(int(r["batch_id"]) for r in spark.read.parquet(f"{folder}/compactions").collect())
    except AnalysisException:
        return []


def _view_before(spark: SparkSession, folder: str, batch_id: int | None) -> DataFrame:
    """The profile table as it stood before micro-batch ``batch_id`` (None: now).

    The newest base compacted before that batch, plus the deltas written
    after it, with each id's newest row winning.
    """
    done = [b for b in _ids_log(spark, folder) if batch_id is None or b < batch_id]
    base_id = done[-1] if done else -1
    base = spark.read.parquet(f"{folder}/bases/batch_id={base_id}").withColumn("_v", F.lit(base_id))
    try:
        deltas = spark.read.parquet(f"{folder}/deltas").where(F.col("batch_id") > base_id)
        if batch_id is not None:
            deltas = deltas.where(F.col("batch_id") < batch_id)
        rows = base.unionByName(deltas.withColumnRenamed("batch_id", "_v").select(*PROFILE_COLUMNS, "_v"))
    except AnalysisException:
        rows = base
    rec = F.struct(*[F.col(c) for c in PROFILE_COLUMNS[1:]])
    return rows.groupBy("id").agg(F.max_by(rec, F.col("_v")).alias("_r")).select(
        "id", *[F.col(f"_r.{c}").alias(c) for c in PROFILE_COLUMNS[1:]]
    )


def current_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The profile table kept by :func:`start_merge_stream` under ``folder``."""
    return _view_before(spark, folder, None)


def profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change feed of :func:`start_merge_stream`: one row for each micro-batch and profile it touched.

    ``old_updated_at`` is NULL for a profile that was new; a record that changed no value counts too.
    """
    changes = spark.read.parquet(f"{folder}/changes")
    return changes.select(F.col("batch_id").cast("long").alias("batch"), "id", "old_updated_at", "new_updated_at")


def start_merge_stream(
    env_stream: DataFrame,
    store: DataFrame,
    folder: str,
    *,
    available_now: bool = True,
    compact_every: int = 20,
):
    """Merge each micro-batch of a combined topic stream into the table once.

    The table under ``folder`` is log-structured: a base (the stored table
    at first) and one delta per micro-batch holding only the profiles that
    batch touched. A profile's merge depends only on its own row and its own
    records, so batch ``N`` reads the current rows of the ids it touches
    (a semi-join the optimizer pushes below the newest-row aggregation),
    merges, and overwrites ``deltas/batch_id=N``; a replay after a restart
    rewrites the same delta. ``changes/batch_id=N`` lists the touched profiles with their
    times before and after. Every ``compact_every`` batches the deltas are
    folded into a new base.
    """
    spark = env_stream.sparkSession
    if not _ids_log(spark, folder):
        try:
            spark.read.parquet(f"{folder}/bases/batch_id=-1")
        except AnalysisException:
            store.select(*PROFILE_COLUMNS).write.parquet(f"{folder}/bases/batch_id=-1")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        records = new_records(batch, f"{folder}/taken", batch_id)
        users, locs = decode_once(spark, records, f"{folder}/quarantine/batch_id={batch_id}")
        touched = users.select("key").unionByName(locs.select("key")).distinct()
        current = _view_before(spark, folder, batch_id).join(
            touched.withColumnRenamed("key", "id"), "id", "left_semi"
        )
        delta = f"{folder}/deltas/batch_id={batch_id}"
        merge_profiles(current, users, locs).select(*PROFILE_COLUMNS).write.mode("overwrite").parquet(delta)
        # The delta holds just the profiles that a record was applied to.
        before = current.select("id", F.col("updated_at").alias("old_updated_at"))
        after = spark.read.parquet(delta).select("id", F.col("updated_at").alias("new_updated_at"))
        after.join(before, "id", "left").write.mode("overwrite").parquet(f"{folder}/changes/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0 and batch_id not in _ids_log(spark, folder):
            _view_before(spark, folder, batch_id + 1).write.mode("overwrite").parquet(
                f"{folder}/bases/batch_id={batch_id}"
            )
            spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(
                f"{folder}/compactions/batch_id={batch_id}"
            )

    w = env_stream.writeStream.option("checkpointLocation", f"{folder}/checkpoints/merge")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.foreachBatch(each_batch).start()
