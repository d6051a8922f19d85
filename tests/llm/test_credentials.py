"""Strong and linked credential spans.  All credentials here are made up for the test."""

import random
import re

from ledgerlake.llm import credentials, personal_data

ASSIGN = re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""")


def strong_spans(text):
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], credentials.STRONG.index(s[0])))


def test_strong_spans_equal_the_plain_patterns(spark):
    rng = random.Random(3)
    parts = ["token", "PassWord", "api_key", "apikey", "=", ":", " ", "  ", '"', "'", "abc", "é", "😀", "AKIA", "ABCDEFGH12345678",
             "0123456789abcdef", "deadbeefdeadbeef", "\n", ".", "x=y", "user = ", "-"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(400)] + [None, "", 'secret_token="aaaaaa']
    rows = {r.n: r for r in credentials.find_credentials(spark.createDataFrame(list(enumerate(texts)), "n int, text string")).collect()}
    assert len(rows) == len(texts)
    for n, text in enumerate(texts[:-1]):
        assert [tuple(s) for s in rows[n].base] == strong_spans(text or ""), text
        assert set(rows[n].base) <= set(rows[n].spans)


LONE = "Kq7vT2mX9rB4wZ6s"


def spans_of(spark, *texts):
    rows = credentials.find_credentials(spark.createDataFrame(list(enumerate(texts)), "n int, text string")).orderBy("n").collect()
    return [[(s.kind, text[s.start : s.end]) for s in row.spans] for row, text in zip(rows, texts, strict=True)]


def test_weak_parts_count_only_together(spark):
    login, place = "username: build-bot", "https://ci.example.com/hook"
    alone, with_login, all_three, far, other_block, no_secret = spans_of(
        spark, f"the code {LONE} here", f"{login}\n{LONE}", f"{place} é {login} {LONE}",
        f"{login} {'word ' * 60}{LONE}", f"{login}\n \n{LONE}", f"{login} at {place}")
    assert alone == far == other_block == no_secret == []
    assert with_login == [("identifier", login), ("secret", LONE)]
    assert all_three == [("endpoint", place), ("identifier", login), ("secret", LONE)]


def test_a_strong_secret_links_its_endpoint(spark):
    (found,) = spans_of(spark, 'host = db.example.com\ntoken = "s3cretvalue"')
    assert [kind for kind, _ in found] == ["endpoint", "assign"]


def test_names_that_the_table_has_already(spark):
    docs = spark.createDataFrame([(1, 2, "token=abcdef")], "base int, spans int, text string")
    for find in (credentials.find_credentials, personal_data.find_personal_data):
        found = find(docs)
        assert found.columns == ["base", "spans", "base_", "spans_"]
        assert found.first().base == 1
    assert credentials.find_credentials(docs.limit(0)).count() == 0


def test_many_spans_in_one_text(spark):
    text = f"user_id=abc {LONE} a@b.example.com 4111 1111 1111 1112 " * 20_000
    docs = spark.createDataFrame([(text,)], "text string")
    assert len(credentials.find_credentials(docs).first().spans) == 40_000
    assert len(personal_data.find_personal_data(docs).first().base) == 20_000
