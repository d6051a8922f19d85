"""Stored documents: write objects under their keys and scan a storage folder.

Spark has no per-row file sink, so objects are written from inside tasks with
PyArrow's filesystem layer (local disks, HDFS and object stores share one API).
Every object has a fixed name, so a retried task rewrites the same files and a
lost executor leaves nothing half-done behind a committed job.  Reading uses
Spark's ``binaryFile`` source.
"""

from __future__ import annotations

import posixpath
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.models import ship_with_tasks


def arrow_uri(root: str) -> str:
    """``root`` as PyArrow names it: ``s3://`` for every kind of S3 address, ``file:///`` for local paths."""
    scheme, _, rest = root.rpartition("://") if "://" in root else root.rpartition("file:")
    if not scheme or scheme == "file":
        return "file:///" + rest.lstrip("/")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}"


def write_objects(docs: DataFrame, root: str, key: str = "object_key", content: str = "content") -> DataFrame:
    """Lazily write each row's ``content`` to ``root/<key>``; returns ``(key, length)`` per object.

    Run an action on the result (for example write it as a manifest) to store the objects.
    """

    ship_with_tasks(__name__)

    def store(batches):
        import pandas as pd
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(arrow_uri(root))
        for pdf in batches:
            lengths = []
            for name, body in zip(pdf[key], pdf[content]):
                target = posixpath.join(base, name)
                fs.create_dir(posixpath.dirname(target), recursive=True)
                with fs.open_output_stream(target) as out:
                    out.write(body)
                lengths.append(len(body))
            yield pd.DataFrame({"key": pdf[key].astype(object), "length": pd.Series(lengths, dtype="int64")})

    return docs.filter(F.col(key).isNotNull() & F.col(content).isNotNull()).select(key, content).mapInPandas(
        store, "key string, length bigint"
    )


def document_scan(spark: SparkSession, root: str, bucket: str) -> DataFrame:
    """Every file under ``root`` as ``(bucket, key, length, content)``; ``key`` is the path below ``root``."""
    root_path = urlparse(root).path.rstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    below_store = F.regexp_replace("path", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")  # without scheme and bucket
    key = F.substring(below_store, len(root_path) + 1, 1 << 30)
    return files.select(F.lit(bucket).alias("bucket"), key.alias("key"), "length", "content")
