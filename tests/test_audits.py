"""Lake audits against brute force over small tables."""

from rows import ENTITIES_DDL, lst
from ledgerlake.operators import audits

WRITES_DDL = f"seq bigint, document_id string, bucket string, entities {ENTITIES_DDL}, category string, processed_at timestamp"
LAKE_DDL = f"document_id string, bucket string, entities {ENTITIES_DDL}, category string, processed_at string, year int, month int, day int"


def test_staleness(spark):
    writes = spark.createDataFrame(
        [
            (1, "a", "b", None, "Meals", None),
            (2, "a", "b", None, "Fuel", None),
            (3, "b", "b", None, None, None),
            (4, "c", "b", None, "Meals", None),
            (5, "d", "b", None, "Meals", None),
            (6, "", "b", None, "Meals", None),
        ],
        WRITES_DDL,
    )
    lines = spark.createDataFrame(
        [
            ("a", "b", None, "Meals", "t", 2025, 1, 1),
            ("b", "b", None, None, "t", 2025, 1, 1),
            ("c", "b", None, "Meals", "t", 2025, 1, 1),
            ("c", "b", None, "Meals ", "t", 2025, 1, 2),
            ("x", "b", None, "Meals", "t", 2025, 1, 1),
        ],
        LAKE_DDL,
    )
    got = sorted(tuple(r) for r in audits.lake_staleness_audit(writes, lines).collect())
    assert got == [("a", "stale", "Fuel", 2), ("c", "stale", "Meals", 4), ("d", "missing", "Meals", 5)]


def test_redelivery(spark):
    ents_a = {"total": lst("1"), "company": lst("X")}
    ents_b = {"company": lst("X"), "total": lst("1")}
    lines = spark.createDataFrame(
        [
            ("a", "b", ents_a, "Meals", "t", 2025, 1, 1),
            ("a", "b", ents_b, "Meals", "t", 2025, 1, 2),
            ("c", "b", None, "Meals", "t", 2025, 1, 1),
            ("c", "b", None, "Meals", "t", 2025, 1, 1),
            ("c", "b", None, "Fuel", "t", 2025, 1, 1),
            ("d", "b", None, None, "t", 2025, 1, 1),
            ("e", "b", None, None, "t", 2025, 1, 1),
            ("e", "b", None, None, "t", None, 1, 1),
            ("f", "b", None, None, "t", None, 1, 1),
            ("f", "b", {}, None, "t", None, 1, 1),
            ("g", "b", None, None, "t", 2025, 1, 1),
            ("g", None, None, "b", "t", 2025, 1, 1),
        ],
        LAKE_DDL,
    )
    audit = audits.lake_redelivery_audit(lines)
    got = sorted(tuple(r) for r in audit.collect())
    assert got == [("a", 2, 2, True), ("c", 3, 1, False), ("e", 2, 1, True), ("f", 2, 0, False), ("g", 2, 1, False)]
    plan = audit._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan  # each line goes into the shuffle at most once
