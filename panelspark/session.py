"""Session helpers: recommended settings, the checkpoint folder and the output root."""

from __future__ import annotations

import atexit
import gc
import hashlib
import time
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

#: Conf key naming the folder where jobs store their tables when no path is given.
OUTPUT_DIR_CONF = "spark.panelspark.output.dir"

#: Bytes of a row group in stored steps; a task that writes holds one in memory.
STEP_ROW_GROUP = 32 << 20

#: Bytes of the batches that a stored step hands to Python workers. Tasks and workers hold a few at a time,
#: which takes much memory where rows have long texts.
WORKER_BATCH = 4 << 20
_WORKER_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

#: Folders of stored steps that are still there, by the table that reads them.
_steps: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()

#: Settings the jobs are tuned for. AQE re-plans joins and coalesces partitions at
#: run time; skew-join splitting covers hot keys; the session zone is pinned so
#: calendar functions never depend on the machine's zone. Batch jobs need no web
#: UI, so none is started unless asked for.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "panelspark", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, registering it with the context.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is read from
    the session and never replaced. On a single machine an unset folder becomes
    ``_checkpoints`` under the output root. On a cluster that could be a disk that
    other machines don't see, so there the job stops instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not (sc.master.startswith("local[") or sc.master == "local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = output_root(spark).rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stored_step(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder beside the checkpoints and return it as read back.

    Like a checkpoint it survives lost executors and cuts the lineage, but keeps
    compressed columns. Every call has a folder of its own, which is removed when the
    Python process ends, since results that read it are evaluated later.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/steps/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_WORKER_BATCH_CONF, None)
    spark.conf.set(_WORKER_BATCH_CONF, str(WORKER_BATCH))
    try:
        df.write.option("parquet.block.size", STEP_ROW_GROUP).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_WORKER_BATCH_CONF)
        else:
            spark.conf.set(_WORKER_BATCH_CONF, before)
    atexit.register(_remove_step, spark, path)
    table = spark.read.schema(df.schema).parquet(path)
    _steps[table] = path
    return table


def drop_steps(*steps: DataFrame) -> None:
    """Remove stored steps that no later result reads, before the process ends."""
    for step in steps:
        _remove_step(step.sparkSession, _steps.pop(step))


def free_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of steps that are done.

    They keep them until the driver's garbage collector finds that nothing refers to
    them, which can take longer than the job. Worth a call after a large stored step.
    Python's own references reach the JVM from another thread, hence the pause.
    """
    for _ in range(2):
        gc.collect()
        time.sleep(0.4)
        spark.sparkContext._jvm.System.gc()


def _remove_step(spark: SparkSession, path: str) -> None:
    """Delete a folder written by :func:`stored_step` if the session can still be reached."""
    jvm = spark.sparkContext._jvm
    if spark.sparkContext._jsc is None or jvm is None:
        return
    where = jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def output_root(spark: SparkSession) -> str:
    """Folder for stored tables: ``spark.panelspark.output.dir`` or the SQL warehouse."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return spark.conf.get("spark.sql.warehouse.dir")


def table_path(spark: SparkSession, name: str, base: str | None = None) -> str:
    """Location of the stored table ``name`` under ``base`` or the output root."""
    return (base or output_root(spark)).rstrip("/") + "/" + name


def job_table(spark: SparkSession, name: str, data_dir: str, out_dir: str | None = None) -> str:
    """Location of a job's table; by default tagged with the source folder.

    A stored table belongs to one source, so a job over another folder never
    replaces files that an earlier result still reads.
    """
    if out_dir is not None:
        return table_path(spark, name, out_dir)
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return table_path(spark, f"{name}_{tag}")


def streaming_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint location of the streaming query ``name`` inside the checkpoint folder."""
    return checkpoint_dir(spark).rstrip("/") + "/streams/" + name
