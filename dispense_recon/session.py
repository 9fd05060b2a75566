"""Spark session setup for the CLI, and concurrent execution of independent actions."""

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results never depend on these settings or on the session time zone.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("dispense-recon")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def configure_worker_python_path(spark: SparkSession) -> None:
    """Make this library importable by a local session's Python workers from any working directory.

    On a cluster, the library is installed on the executors or shipped with `--py-files`.
    """
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        existing_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys(
            [*filter(None, existing_paths), str(Path(__file__).resolve().parents[2])]
        )
        sc.environment["PYTHONPATH"] = os.pathsep.join(paths)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs do not leave executors idle.

    Returns the results in input order. If an action fails, its error is raised after all finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
