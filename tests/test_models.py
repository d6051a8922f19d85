"""User models: retries with back-off, one call per document, quarantine of failures."""

import posixpath

import pytest

import flaky_models
from ledgerlake.operators import extraction, ocr, quarantine
from ledgerlake.operators.models import RetryPolicy, call_with_retries, score_rows

FAST = RetryPolicy(retries=6, first_wait=0.0, factor=2.0)


def test_retry_policy_waits():
    assert RetryPolicy().waits() == [2.0, 4.0, 8.0, 16.0, 32.0, 64.0]
    waits = []
    attempts = iter([RuntimeError("a"), RuntimeError("b"), "ok"])

    def flaky():
        item = next(attempts)
        if isinstance(item, Exception):
            raise item
        return item

    assert call_with_retries(flaky, RetryPolicy(), sleep=waits.append) == ("ok", 3, None)
    assert waits == [2.0, 4.0]
    result, n, err = call_with_retries(lambda: 1 / 0, RetryPolicy(retries=2, first_wait=1.0), sleep=waits.append)
    assert (result, n) == (None, 3) and err.startswith("ZeroDivisionError")


def test_failed_rows_of_a_batch_share_their_waits():
    calls = []

    def model(number):
        calls.append(number)
        if number < 10 or calls.count(number) < 2:
            raise RuntimeError("busy")
        return number

    waits = []
    got = score_rows(model, [(n,) for n in range(12)], RetryPolicy(retries=3, first_wait=1.0), sleep=waits.append)
    assert waits == [1.0, 2.0, 4.0]
    assert got[10:] == [(10, 2, None), (11, 2, None)]
    assert got[:10] == [(None, 4, "RuntimeError: busy")] * 10


def token_docs(spark):
    rows = [
        ("k1", "b", ["ACME", "TOTAL", "5.00"], [[0, 0, 10, 10]] * 3),
        ("k2", "b", ["BROKEN", "DOC"], [[0, 0, 10, 10]] * 2),
        ("k3", "b", [], []),
    ]
    return spark.createDataFrame(rows, "s3_key string, s3_bucket string, words array<string>, bboxes array<array<int>>")


def test_model_extract_retries_and_quarantines(spark, scratch):
    out = extraction.model_extract(token_docs(spark), flaky_models.failing_twice, FAST)
    assessed = quarantine.assess(out, status_code="status", error="error")
    accepted, rejected = quarantine.write_outcomes(assessed, posixpath.join(scratch, "outcomes"))
    back = {r.s3_key: r for r in quarantine.read_outcomes(spark, posixpath.join(scratch, "outcomes")).collect()}
    assert back["k1"].accepted and back["k1"].attempts == 3 and back["k1"].entities["company"].L[0].S == "ACME"
    assert not back["k2"].accepted and back["k2"].attempts == 7 and "model unavailable" in back["k2"].reason
    assert not back["k3"].accepted and back["k3"].attempts == 0 and back["k3"].status == 400
    assert len(back) == 3
    assert spark.read.parquet(rejected).count() == 2 and spark.read.parquet(accepted).count() == 1


def test_quarantine_reasons(spark):
    # Made-up extractor results, including a deliberately broken reply.
    rows = [
        ("a", 200, '{"company": ["A"]}'),
        ("b", 200, None),
        ("c", 200, "{broken"),
        ("d", 200, "[1]"),
        ("e", 200, '{"statusCode": 400, "body": "x"}'),
        ("f", 200, '{"statusCode": 200, "company": ["F"]}'),
        ("g", 500, '{"company": ["G"]}'),
        ("h", None, '{"company": ["H"]}'),
    ]
    df = spark.createDataFrame(rows, "s3_key string, status_code int, response string")
    got = {r.s3_key: (r.accepted, r.reason) for r in quarantine.assess(df).collect()}
    assert got["a"] == (True, None) and got["f"] == (True, None)
    assert got["b"] == (False, "missing reply")
    assert got["c"] == (False, "invalid JSON")
    assert got["d"] == (False, "reply is not a JSON object")
    assert got["e"] == (False, "error reply, statusCode 400")
    assert got["g"] == (False, "status code 500")
    assert got["h"] == (False, "status code missing")


def test_ocr_batch_keeps_failed_documents(spark):
    docs = spark.createDataFrame([("a", b"ACME TOTAL 5"), ("b", b"corrupt")], "key string, content binary")
    out = {r.s3_key: r for r in ocr.ocr_batch(docs, flaky_models.echo_recognizer, RetryPolicy(retries=1, first_wait=0.0)).collect()}
    assert out["a"].n_words == 3 and out["a"].error is None
    assert out["b"].blocks is None and out["b"].attempts == 2 and "cannot read" in out["b"].error


def test_text_layer_recognizer(spark):
    # A made-up receipt body: a PDF-like header, text lines, then binary noise.
    body = b"%PDF-1.4\n% receipt\nQuillmoor Cafe\n12 Road\nTOTAL 10.05\n\xc1\x00\xdc binary\nq~\n\xff\xfe"
    docs = spark.createDataFrame([("a", body)], "key string, content binary")
    out = ocr.ocr_batch(docs).first()
    words = [b.Text for b in out.blocks if b.BlockType == "WORD" and b.Confidence > 50]
    assert words == ["Quillmoor", "Cafe", "12", "Road", "TOTAL", "10.05"]
    lines = [(b.Text, b.Confidence) for b in out.blocks if b.BlockType == "LINE"]
    assert lines == [("Quillmoor Cafe", 99.0), ("12 Road", 99.0), ("TOTAL 10.05", 99.0), ("q~", 30.0)]


@pytest.mark.parametrize(
    "lines, company, address, total",
    [
        ([["ACME", "CAFE"], ["1", "Road"], ["SUB", "TOTAL", "4.00"], ["TOTAL", "5.00"]], ["ACME", "CAFE"], ["1", "Road"], ["5.00"]),
        ([["RECEIPT"], ["ACME"], ["2", "Lane"], ["TOTAL", "RM", "9.00"]], ["ACME"], ["2", "Lane"], ["RM", "9.00"]),
        ([["ACME"], ["3", "Way"]], ["ACME"], ["3", "Way"], None),
    ],
)
def test_layout_rules(spark, lines, company, address, total):
    words, boxes = [], []
    for i, line in enumerate(lines):
        for j, w in enumerate(line):
            words.append(w)
            boxes.append([100 * j, 50 * i, 100 * j + 80, 50 * i + 30])
    df = spark.createDataFrame([("k", "b", words, boxes)], "s3_key string, s3_bucket string, words array<string>, bboxes array<array<int>>")
    ents = extraction.layout_extract(df).first().entities

    def tokens(name):
        return None if name not in ents else [i.S for i in ents[name].L]

    assert (tokens("company"), tokens("address"), tokens("total")) == (company, address, total)


def test_layout_rules_with_missing_words_and_corners(spark):
    rows = [("a", "b", ["ACME", None, "TOTAL", "5"], [[0, 0, 9, 9], [0, None, 9, 9], [0, 50, 9, 59], [9, 50, 9, 59]]), ("e", "b", [], []), ("n", "b", [None], [[0, 0, 9, 9]])]
    df = spark.createDataFrame(rows, "s3_key string, s3_bucket string, words array<string>, bboxes array<array<int>>")
    got = {r.s3_key: (r.status, r.entities and {k: [i.S for i in v.L] for k, v in r.entities.items()}) for r in extraction.layout_extract(df).collect()}
    # A box without corners starts no line, and neither does the one after it.
    assert got == {"a": (200, {"company": ["ACME", "TOTAL", "5"], "total": ["5"]}), "e": (400, None), "n": (200, {})}


def test_assemble_from_words_matches_nested(spark):
    from test_ocr import responses

    resp = responses(spark)
    long_form = ocr.bbox_normalize(ocr.ocr_words(resp))
    got = {r.s3_key: (r.words, r.bboxes, r.n_words) for r in ocr.assemble_words(long_form, resp).collect()}
    want = {r.s3_key: (r.words, r.bboxes, r.n_words) for r in ocr.ocr_assemble(resp).collect()}
    assert got == want


def test_upsert_applies_latest_writes(spark):
    from ledgerlake.operators import keyed

    ddl = "seq bigint, document_id string, bucket string, entities map<string,struct<S:string,L:array<struct<S:string>>>>, category string, processed_at timestamp"
    current = keyed.current_documents(spark.createDataFrame([(1, "a", "b", None, "Meals", None), (2, "b", "b", None, "Fuel", None)], ddl))
    writes = spark.createDataFrame([(3, "a", "b", None, "Travel", None), (4, "c", "b", None, None, None), (5, "", "b", None, "X", None)], ddl)
    got = sorted((r.document_id, r.seq, r.category) for r in keyed.document_upsert(current, writes).collect())
    assert got == [("a", 3, "Travel"), ("b", 2, "Fuel"), ("c", 4, None)]


def test_only_package_modules_ship_by_value():
    from pyspark import cloudpickle

    from ledgerlake.operators.models import ship_with_tasks

    ship_with_tasks("builtins", "json", "ledgerlake.operators.recognizers")
    registered = cloudpickle.list_registry_pickle_by_value()
    assert "ledgerlake.operators.recognizers" in registered
    assert "builtins" not in registered and "json" not in registered
