"""Session defaults and the shared work folder.

Jobs that write (reports, quarantine tables, stream checkpoints) place their output
under the folder the cluster names in ``spark.checkpoint.dir``.  The library never
invents a machine-local folder: on a cluster that setting must point at shared
storage, and a job fails loudly when it is missing.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import SparkSession

#: Version of the layout of job outputs and stream checkpoints under the work
#: folder; raised whenever a job's stored output changes shape, so a new release
#: never resumes from state written in an older layout.
OUTPUT_LAYOUT = 5

#: Settings every job benefits from: adaptive execution (coalescing, skew-join
#: splitting), UTC as the session clock, Arrow for the few Python stages, and a
#: RocksDB state store so stream state (the change export's redelivery window)
#: lives on local disk with incremental checkpoints instead of the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerlake", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no context
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs that write"
        )
    return root


def work_dir(spark: SparkSession, job: str, source: str | None = None, fresh: bool = False) -> str:
    """Folder for one job's output under the checkpoint root.

    ``source`` (the input folder) is folded into the name so that runs over
    different inputs never share state; ``fresh`` adds a unique suffix for jobs
    that must append to an empty target.
    """
    parts = [checkpoint_root(spark).rstrip("/"), "ledgerlake", f"layout-{OUTPUT_LAYOUT}", job]
    if source is not None:
        parts.append(hashlib.sha1(source.encode("utf-8")).hexdigest()[:12])
    if fresh:
        parts.append(uuid.uuid4().hex)
    return posixpath.join(*parts)
