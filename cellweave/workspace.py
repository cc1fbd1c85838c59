"""The shared working directory for checkpoints, intermediate tables and default job outputs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"

# DataFrame attribute holding a table's path. A module-level registry would be pickled with tasks.
_APP_DIR_ATTR = "_cellweave_folder"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="cellweave-"))
    return sc.getCheckpointDir()


def join_path(base_dir: str, *parts: str) -> str:
    """Join path parts with forward slashes, which work on every Hadoop file system."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return join_path(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def as_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet so Spark has accurate size statistics for join planning.

    Spark can then broadcast the table if it is small, or else split the other side's skewed keys.
    The table gets its own directory, which is deleted by `discard` or on application exit.
    """
    table_dir = make_unique_path(df.sparkSession, "table")
    df.write.parquet(table_dir)
    file_system, hadoop_path = get_fs_and_path(df.sparkSession, table_dir)
    file_system.deleteOnExit(hadoop_path)
    table = df.sparkSession.read.schema(df.schema).parquet(table_dir)
    vars(table)[_APP_DIR_ATTR] = table_dir
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the directories backing `as_table` results. The tables must not be read afterwards."""
    for table in tables:
        file_system, hadoop_path = get_fs_and_path(
            table.sparkSession, vars(table).pop(_APP_DIR_ATTR)
        )
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete each write's shuffle files as soon as it finishes."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true")


def limit_arrow_batch_size(
    spark: SparkSession, max_rows: int
) -> AbstractContextManager[None]:
    """Within this context, limit Arrow batches sent to Python workers to `max_rows` rows."""
    return _override_conf(spark, _ARROW_BATCH_SIZE_KEY, max_rows)


def with_fixed_partitions(df: DataFrame) -> DataFrame:
    """Pin a file scan's input splits across passes without materializing its rows.

    Spark otherwise recomputes the splits for each query based on the cores available at the time.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the context. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
        return [future.result() for future in futures]
