"""Session settings and the shared work folder.

Jobs that write side tables (quarantine, audit, topic folders, streaming
checkpoints) place them under the cluster's shared checkpoint folder, named
by ``spark.checkpoint.dir``. On a local master with no folder configured, a
fresh temporary folder is used, which is what tests and single-machine runs
want; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "keyflow",
    *,
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with UTC time, adaptive execution and RocksDB streaming state."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written side tables.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context). Only on a local master is a temporary folder created when
    none is configured.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="keyflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/keyflow-runs/{job}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local master.

    Needed before operators that run Python functions on executors (keyed
    state with ``applyInPandasWithState``): local Python workers do not see
    the driver's ``sys.path``. The package is zipped once per application
    into the checkpoint root and added with ``addPyFile``. On a cluster,
    install the package on the executors or pass it with ``--py-files``;
    nothing is shipped from here.
    """
    import os
    import zipfile

    import keyflow

    sc = spark.sparkContext
    if not _is_local(spark) or sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(keyflow.__file__))
    local = run_folder(spark, "python").removeprefix("file:")
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "keyflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def write_table(df: DataFrame, path: str, *partition_by: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet, with the writer's ``options``, and read it back.

    It is read with its known schema: a partitioned table without rows has no
    files that could tell it.
    """
    df.write.partitionBy(*partition_by).options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Used where one intermediate result feeds several branches of a plan:
    it is computed exactly once, and later stages (and retries after a lost
    executor) start from the written files instead of the full lineage.
    ``options`` are those of the Parquet writer, such as ``compression``.
    """
    return write_table(df, f"{run_folder(df.sparkSession, 'tables')}/{name}", **options)
