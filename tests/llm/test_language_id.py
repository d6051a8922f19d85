import numpy as np

from ledgerlake.llm import language_id


def plain_profile(text):
    """Letter triples added up one by one."""
    text = f"\n{text.lower()}\n"
    total = np.zeros(language_id.DIMENSIONS)
    vector = {c: language_id.letter_vector(ord(c) if c.isalpha() else 0).astype(float) for c in set(text)}
    for a, b, c in zip(text, text[1:], text[2:]):
        if b.isalpha():
            total += np.roll(vector[a], 2) * np.roll(vector[b], 1) * vector[c]
    return total


def test_profiles_equal_a_plain_sum_wherever_texts_are_cut(monkeypatch):
    texts = ["Über den Wolken, 3 Äpfel", "a", "", None, "ab cd efg " * 9, "ΣΟΦΟΣ İstanbul"]
    for block in (1 << 20, 7, 1):
        monkeypatch.setattr(language_id, "BLOCK_CHARS", block)
        for text, found in zip(texts, language_id.profiles(texts), strict=True):
            assert np.array_equal(found, plain_profile(text or "")), (block, text)


def test_more_languages_than_fit_at_once(spark, monkeypatch):
    words = {"en": "the house and the garden", "de": "das Haus und der Garten", "fr": "la maison et le jardin", "es": "la casa y el huerto"}
    docs = spark.createDataFrame([(lang, text) for lang, text in words.items()] + [(None, "12"), (None, None)], "lang string, text string")

    def predicted():
        trained = language_id.train_profiles(docs)
        rows = language_id.identify_language(docs, trained).collect()
        kept = language_id.in_known_language(docs, trained)
        return {r.text: (r.lang_pred, round(r.score, 9)) for r in rows}, kept.columns, kept.count()

    at_once = predicted()
    assert {text: lang for text, (lang, _) in at_once[0].items()} == {text: lang for lang, text in words.items()} | {"12": "und", None: "und"}
    monkeypatch.setattr(language_id, "LANGUAGES_AT_ONCE", 1)
    assert predicted() == at_once == (at_once[0], docs.columns, 4)
