"""ledgerlake: receipt and expense analytics as Spark jobs.

The package turns storage notifications, text-detection output and model replies
into stored, categorised expense records, keeps a keyed table of documents,
exports its changes into a date-partitioned JSON Lines lake, reports spend per
category and trains a category classifier.  Every step is a DataFrame, Spark SQL,
Structured Streaming or MLlib job.

Layout:

* ``functions`` -- column expressions (amount parsing, entity access, JSON shapes, UTC dates).
* ``sources``   -- readers and writers: the lake, stored objects, the catalog.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- whole jobs that read input tables, run operators and write results.
* ``streaming`` -- the same jobs as restartable Structured Streaming queries.
"""

__version__ = "0.1.0"
