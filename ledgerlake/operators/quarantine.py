"""Accepting or quarantining extractor results.

A result is rejected when its reply is missing, not valid JSON, not a JSON object,
carries a ``statusCode`` other than 200, has an HTTP status other than 200, or the
model stage failed after its retries.  The decision and its reason become columns;
accepted and rejected rows are then written in one job, partitioned by the
decision, so the work upstream (model calls included) runs once and the two
tables always add up to the input.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import json_shapes as J


def rejection_reason(response: Column, status_code: Column | None = None, error: Column | None = None) -> Column:
    """Null for an acceptable reply, else why it is rejected (first failing check)."""
    v = J.parse(response)
    reply_status = F.try_variant_get(v, "$.statusCode", "int")
    checks: list[tuple[Column, Column]] = []
    if error is not None:
        checks.append((error.isNotNull(), F.concat(F.lit("model failed: "), error)))
    checks += [
        (response.isNull(), F.lit("missing reply")),
        (v.isNull(), F.lit("invalid JSON")),
        (J.kind(v) != "OBJECT", F.lit("reply is not a JSON object")),
        (
            F.map_contains_key(J.object_members(v), F.lit("statusCode")) & ~F.coalesce(reply_status == 200, F.lit(False)),
            F.concat(F.lit("error reply, statusCode "), F.coalesce(reply_status.cast("string"), F.lit("not a number"))),
        ),
    ]
    if status_code is not None:
        checks.append(
            (
                ~F.coalesce(status_code == 200, F.lit(False)),
                F.concat(F.lit("status code "), F.coalesce(status_code.cast("string"), F.lit("missing"))),
            )
        )
    reason = F.when(checks[0][0], checks[0][1])
    for cond, text in checks[1:]:
        reason = reason.when(cond, text)
    return reason


def assess(results: DataFrame, response: str = "response", status_code: str | None = "status_code", error: str | None = None) -> DataFrame:
    """Add ``accepted`` and ``reason``."""
    reason = rejection_reason(
        F.col(response),
        F.col(status_code) if status_code else None,
        F.col(error) if error else None,
    )
    return results.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def write_outcomes(assessed: DataFrame, path: str) -> tuple[str, str]:
    """Write accepted and rejected rows in one job; returns the (accepted, quarantine) folders."""
    assessed.write.mode("overwrite").partitionBy("accepted").parquet(path)
    return posixpath.join(path, "accepted=true"), posixpath.join(path, "accepted=false")


def read_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """All assessed rows back, with ``accepted`` from the folder names (read as text, so cast)."""
    return spark.read.parquet(path).withColumn("accepted", F.col("accepted").cast("boolean"))
