"""Spark runtime helpers for sessions, shared temporary storage and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM won't JIT-compile larger methods, which codegen can produce for very wide ledgers.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def open_session() -> SparkSession:
    """Get or create the CLI's session. The master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("ledgercast")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or urlparse(configured_dir).path.strip("./") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgercast-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for an HDFS, object store or local path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows`` (very large if unknown) without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and save it to a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregate metrics to ``rows`` and return it with the ``Observation``.

    The metrics are computed as part of the next action on the returned DataFrame.
    """
    observation = Observation()
    metric_cols = [F.expr(f"{expr} AS {name}") for name, expr in metrics.items()]
    return rows.observe(observation, *metric_cols), observation


def materialize_with_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return it with the values collected by ``observe_metrics``."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Results are returned in input order. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
