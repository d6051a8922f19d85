import random
import re

from ledgerlake.llm import jobs, periodic_runs


def all_runs(words):
    """Every run by comparing all words at every lag."""
    runs = {}
    for lag in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - lag:
            end = start
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            if end > start and end - start + lag >= max(6, 4 * lag):
                runs.setdefault((start, end - start + lag), lag)
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_text(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        pattern = [rng.choice("abcdefg") for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 33, 40, 64, 70]))]
        words += (pattern * 9)[: rng.randint(1, len(pattern) * 9)]
        if rng.random() < 0.5:
            words.append(str(rng.random()))
    return rng.choice([" ", "\n", "\t "]).join(words)


def test_runs_equal_a_scan_of_all_lags(spark):
    rng = random.Random(11)
    texts = [random_text(rng) for _ in range(300)] + [None, "", " \n", "a\x1cb a\x1cb", "é é é é é é", "x " * 5]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    rows = {r.n: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    found = 0
    for n, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        assert [tuple(r) for r in rows[n].runs] == runs, text
        assert rows[n].collapsed == collapsed(words, runs)
        found += len(runs)
    assert found > 300


def test_long_texts(spark):
    rng = random.Random(2)
    passage = [str(rng.randrange(300)) for _ in range(30_000)]
    docs = spark.createDataFrame([(1, "again " * 500_000), (2, " ".join(passage * 5 + passage[:7]))], "n int, text string")
    runs = {r.n: [tuple(x) for x in r.runs] for r in periodic_runs.collapse_runs(docs).collect()}
    assert runs[1] == [(0, 500_000, 1)]
    assert (0, 150_007, 30_000) in runs[2]


def test_digest(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c c c c c c c c"), (2, None)], "doc_id long, text string")
    row, empty = jobs.run_digest(docs).orderBy("doc_id").collect()
    assert row[1:6] == (2, 0, 8, 2, 4000)  # equally long: the first one
    assert empty[1:6] == (0, None, None, None, None)
    assert row.runs_sha256 != empty.runs_sha256 == empty.collapsed_sha256


def test_clashing_names_and_empty_tables(spark):
    docs = spark.createDataFrame([(5, "x " * 6)], "runs int, text string")
    found = periodic_runs.collapse_runs(docs)
    assert found.columns == ["runs", "runs_", "collapsed"] and found.first().runs == 5
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
