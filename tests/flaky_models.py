"""Model stand-ins for tests: they fail on purpose to exercise retries and quarantine."""

import json


class FailingFirstCalls:
    """Raises on the first ``failures`` calls per document, then echoes the words."""

    def __init__(self, failures):
        self.failures = failures
        self.calls = {}

    def __call__(self, words, bboxes):
        key = " ".join(words)
        self.calls[key] = self.calls.get(key, 0) + 1
        if "BROKEN" in words or self.calls[key] <= self.failures:
            raise RuntimeError(f"model unavailable for {key}")
        return {"entities": {"company": words[:1], "total": words[-1:]}}


def failing_twice():
    return FailingFirstCalls(2)


def echo_recognizer():
    def recognize(content):
        text = bytes(content).decode("utf-8")
        if text == "corrupt":
            raise ValueError("cannot read document")
        return [{"BlockType": "WORD", "Text": w, "Confidence": 1.0,
                 "Geometry": {"BoundingBox": {"Width": 0.1, "Height": 0.1, "Left": 0.1 * i, "Top": 0.1}}}
                for i, w in enumerate(text.split())]

    return recognize


def as_json(obj):
    return json.dumps(obj)


def keyword_classifier():
    """Labels a text by a keyword; raises for texts containing FAIL."""

    def classify(text):
        if "FAIL" in text:
            raise RuntimeError("classifier unavailable")
        label = "Meals" if "Cafe" in text else "Other"
        return [{"label": label, "score": 0.9}]

    return classify


class BatchClassifier:
    """Labels whole batches; a batch with a text containing FAIL raises.  Counts its calls in every label."""

    def __init__(self):
        self.calls = 0

    def __call__(self, text):
        raise AssertionError("rows must come in batches")

    def many(self, rows):
        self.calls += 1
        if any("FAIL" in text for (text,) in rows):
            raise RuntimeError("classifier unavailable")
        return [[{"label": f"call {self.calls} of {len(rows)}"}] for _ in rows]
