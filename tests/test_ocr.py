"""Words, boxes and token documents from text-detection responses."""

from ledgerlake.operators import ocr
from ledgerlake.schemas import OCR_RESPONSE


def block(kind, text, left, top, width, height):
    return {"BlockType": kind, "Text": text, "Confidence": 99.0,
            "Geometry": {"BoundingBox": {"Width": width, "Height": height, "Left": left, "Top": top}}}


def responses(spark):
    rows = [
        ("k1", "b", [
            block("PAGE", None, 0.0, 0.0, 1.0, 1.0),
            block("LINE", "A B", 0.25, 0.5, 0.5, 0.125),
            block("WORD", "A", 0.25, 0.5, 0.25, 0.125),
            block("WORD", "B", 0.1, 0.1239, 0.7, 0.05),
            block("LINE", "C", 0.0, 0.75, 0.25, 0.5),
            block("WORD", "C", -0.0015, 0.75, 0.25, 0.5),
        ]),
        ("k2", "b", None),
        ("k3", "b", []),
        ("k4", "b", [block("LINE", "only a line", 0.1, 0.1, 0.1, 0.1)]),
    ]
    return spark.createDataFrame(rows, OCR_RESPONSE)


def test_boxes_truncate_without_clamping(spark):
    words = ocr.bbox_normalize(ocr.ocr_words(responses(spark))).orderBy("s3_key", "pos").collect()
    assert [(w.s3_key, w.pos, w.word, w.bbox) for w in words] == [
        ("k1", 0, "A", [250, 500, 500, 625]),
        ("k1", 1, "B", [100, 123, 799, 173]),
        ("k1", 2, "C", [-1, 750, 248, 1250]),
    ]


def test_assemble_keeps_wordless_documents(spark):
    docs = {r.s3_key: r for r in ocr.ocr_assemble(responses(spark)).collect()}
    assert docs["k1"].words == ["A", "B", "C"]
    assert docs["k1"].bboxes == [[250, 500, 500, 625], [100, 123, 799, 173], [-1, 750, 248, 1250]]
    assert docs["k1"].n_words == 3
    for key in ("k2", "k3", "k4"):
        assert docs[key].words == [] and docs[key].bboxes == [] and docs[key].n_words == 0


def test_empty_gate(spark):
    gate = {r.s3_key: (r.n_words, r.status) for r in ocr.ocr_empty_gate(responses(spark)).collect()}
    assert gate == {"k1": (3, 200), "k2": (0, 400), "k3": (0, 400), "k4": (0, 400)}


def test_assemble_needs_no_shuffle(spark):
    plan = ocr.ocr_assemble(responses(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_corrupt_box_does_not_fail(spark):
    # A made-up response with a box fraction far outside the page.
    rows = [("k", "b", [block("WORD", "X", 1e12, 0.5, 0.1, 0.1)])]
    out = ocr.bbox_normalize(ocr.ocr_words(spark.createDataFrame(rows, OCR_RESPONSE))).first()
    assert out.bbox == [None, 500, None, 600]
