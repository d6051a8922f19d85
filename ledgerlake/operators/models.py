"""Running user models over a table: one load per task, bounded retries, no lost rows.

A model is given as a *factory*, a picklable callable that returns the model; each
task calls it once and then scores its rows in Arrow batches through
``mapInPandas``.  Calls that raise are retried with exponential back-off (6 retries,
first wait 2 s, doubling, by default), all failed rows of a batch together, so a batch
waits once however many of its rows fail; when every attempt fails the row keeps its input, a null output, the number of attempts and the error text, so
one bad document never fails the job or its neighbours.  Split accepted and failed
rows only after the output is written (see :mod:`ledgerlake.operators.quarantine`),
so the model runs once per document.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def ship_with_tasks(*module_names: str) -> None:
    """Send the code of these modules to Python workers inside the task closures.

    Executors normally import the installed package; pickling these small modules
    by value also lets the model stages run where the package is not installed.
    """
    from pyspark import cloudpickle

    for name in module_names:
        module = sys.modules.get(name)
        if module is not None and name.split(".")[0] == __name__.split(".")[0]:
            cloudpickle.register_pickle_by_value(module)


@dataclass(frozen=True)
class RetryPolicy:
    """Retries after the first attempt, first wait in seconds, growth factor of the wait."""

    retries: int = 6
    first_wait: float = 2.0
    factor: float = 2.0

    def waits(self) -> list[float]:
        return [self.first_wait * self.factor**i for i in range(self.retries)]


def call_with_retries(fn: Callable[[], object], policy: RetryPolicy, sleep: Callable[[float], None] = time.sleep):
    """``(result, attempts, error)``: the first successful result, or None and the last error."""
    waits = policy.waits()
    attempt = 0
    while True:
        attempt += 1
        try:
            return fn(), attempt, None
        except Exception as exc:
            if attempt > len(waits):
                return None, attempt, f"{type(exc).__name__}: {exc}"
            sleep(waits[attempt - 1])


def adapt(model: Callable, prepare: Callable[..., tuple], finish: Callable) -> Callable:
    """``model`` with its inputs passed through ``prepare`` and its results through ``finish``, one by one or ``many``."""
    def one(*row):
        return finish(model(*prepare(*row)))

    if hasattr(model, "many"):
        one.many = lambda rows: [r if isinstance(r, Exception) else finish(r) for r in model.many([prepare(*row) for row in rows])]
    return one


def attempt_rows(model: Callable, rows: list[tuple]) -> list:
    """The result of every row, or the exception that it failed with.

    A model with a method ``many(rows)`` gets all rows in one call.  When that call raises, its
    halves are tried apart, so one bad row costs a few more calls and fails alone.
    """
    if not hasattr(model, "many"):
        results = []
        for row in rows:
            try:
                results.append(model(*row))
            except Exception as error:
                results.append(error)
        return results
    try:
        results = list(model.many(rows))
        if len(results) != len(rows):
            raise ValueError(f"the model returned {len(results)} results for {len(rows)} rows")
        return results
    except Exception as error:
        if len(rows) == 1:
            return [error]
    middle = len(rows) // 2
    return attempt_rows(model, rows[:middle]) + attempt_rows(model, rows[middle:])


def score_rows(
    model: Callable, rows: list[tuple], policy: RetryPolicy, sleep: Callable[[float], None] = time.sleep
) -> list[tuple[object, int, str | None]]:
    """``(result, attempts, error)`` of every row; the failed rows are retried together after a shared wait."""
    outcomes: list = [None] * len(rows)
    pending = list(range(len(rows)))
    for attempt, wait in enumerate([*policy.waits(), None], start=1):
        if not pending:
            break
        results = attempt_rows(model, [rows[i] for i in pending])
        failed = []
        for i, result in zip(pending, results, strict=True):
            if isinstance(result, Exception):
                outcomes[i] = (None, attempt, f"{type(result).__name__}: {result}")
                failed.append(i)
            else:
                outcomes[i] = (result, attempt, None)
        pending = failed
        if pending and wait is not None:
            sleep(wait)
    return outcomes


def run_model(
    df: DataFrame,
    factory: Callable[[], Callable],
    inputs: list[str],
    output: str,
    output_type: T.DataType,
    policy: RetryPolicy = RetryPolicy(),
    skip: str | None = None,
) -> DataFrame:
    """Add ``output`` (the model's result per row), ``attempts`` and ``error``.

    ``factory()`` is called once per task and must return ``model(*row_inputs)``.  A model
    that also has a method ``many(rows)`` is called once for each batch of rows instead; it
    returns one result per row, or an exception for a row that failed.
    Rows whose boolean column ``skip`` is true are not scored (null output,
    0 attempts): a ``when`` around a Python function would not stop the call.
    """
    schema = T.StructType(
        df.schema.fields
        + [
            T.StructField(output, output_type),
            T.StructField("attempts", T.IntegerType()),
            T.StructField("error", T.StringType()),
        ]
    )

    ship_with_tasks(__name__, getattr(factory, "__module__", ""), type(factory).__module__)

    def score(batches):
        import pandas as pd

        model = None
        for pdf in batches:
            wanted = [i for i in range(len(pdf)) if skip is None or not bool(pdf[skip].iat[i])]
            if wanted and model is None:
                model = factory()
            outcomes = [(None, 0, None)] * len(pdf)
            scored = score_rows(model, [tuple(pdf[c].iat[i] for c in inputs) for i in wanted], policy)
            for i, outcome in zip(wanted, scored):
                outcomes[i] = outcome
            outs, attempts, errors = ([outcome[k] for outcome in outcomes] for k in range(3))
            yield pdf.assign(
                **{output: pd.Series(outs, index=pdf.index, dtype=object)},
                attempts=pd.Series(attempts, index=pdf.index, dtype="int32"),
                error=pd.Series(errors, index=pdf.index, dtype=object),
            )

    return df.mapInPandas(score, schema)
