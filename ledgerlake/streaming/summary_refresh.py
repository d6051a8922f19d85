"""Keep the served category summary current while lake lines arrive.

The stream keeps, per category, the running line count and amount sum in its
state (a handful of rows, however large the lake grows) and emits the complete
summary after every micro-batch; ``foreachBatch`` publishes it as the new version of the
served report.  The batch is consumed before the write, so the running totals are committed
whether or not serving succeeds.  A failing refresh is logged and skipped: the next micro-batch carries the
complete summary again, so ingestion never stops for it.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators.analytics import category_summary, spend_amount
from ledgerlake.operators.models import RetryPolicy, call_with_retries
from ledgerlake.streaming.common import apply_trigger

log = logging.getLogger(__name__)


#: Serving the summary is retried 3 times, first after 1 s, doubling.
SERVE_RETRIES = RetryPolicy(retries=3, first_wait=1.0, factor=2.0)


def start_summary_refresh(
    lines: DataFrame,
    summary_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    writer=None,
    retry: RetryPolicy = SERVE_RETRIES,
) -> StreamingQuery:
    """Start refreshing ``summary_path`` from a streaming DataFrame of lake lines.

    ``writer(summary, path)`` replaces the served summary (default: publish a new version);
    a failing write is retried under ``retry``, then logged and skipped.
    """
    from ledgerlake.plans.reports import report_write

    write = writer or report_write

    def refresh(summary: DataFrame, batch_id: int) -> None:
        # Consume the batch first (one row per category) so the running totals are
        # committed even when serving the summary fails.
        summary = summary.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            summary.count()
            _, attempts, error = call_with_retries(lambda: write(summary, summary_path), retry)
            if error is not None:
                log.error("summary refresh failed in micro-batch %s after %s attempts: %s", batch_id, attempts, error)
        finally:
            summary.unpersist()

    agg = category_summary(spend_amount(lines))
    stream = agg.writeStream.outputMode("complete").foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return apply_trigger(stream, trigger).start()
