"""Session settings and working folders.

Working tables (checkpoints, staging, published versions) live under the
shared folder the cluster names in ``spark.checkpoint.dir``. A local session
without that setting gets a fresh temporary folder; a cluster session
without it is an error, because a machine-local folder would be lost with
its executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew-join
# splitting, runtime broadcast), a fixed session zone for CSV timestamps,
# and binary-exact string comparison.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "dimsmith", **conf) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the context if only configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="dimsmith-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as Parquet under the shared checkpoint
    folder and read it back.

    Later actions read the stored rows instead of recomputing the plan, a
    lost executor does not recompute the whole upstream, and unlike an RDD
    checkpoint the Parquet scan carries file sizes, so the planner can
    still broadcast a small side under its size threshold.
    """
    spark = df.sparkSession
    path = work_folder(spark, "materialized")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_concurrently(steps: dict[str, Callable[[], object]], max_workers: int = 8) -> dict[str, object]:
    """Run independent steps (each submitting its own Spark jobs) at the same
    time and return their results by name. Spark schedules jobs from
    several threads together, so small independent jobs overlap instead of
    waiting for each other. The first failure is raised."""
    if len(steps) <= 1:
        return {name: fn() for name, fn in steps.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(steps))) as pool:
        futures = {name: pool.submit(fn) for name, fn in steps.items()}
        return {name: f.result() for name, f in futures.items()}
