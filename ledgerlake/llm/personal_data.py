"""Personal data in text, found by labelers that vote.

Strict patterns with checks find e-mail and IP addresses, payment cards and phone numbers;
these spans always stand.  Looser patterns propose more spans: cards that fail the check
digit, phone numbers without a country code and secret tokens.  On every proposal three
labelers vote for, against or not at all: a pattern on its shape, a gazetteer of prefixes
and a list of words in the text before it.

Nobody labels by hand.  Expectation-maximisation estimates from the votes alone how often
each labeler is right for each kind of span (Dawid and Skene, 1979), and so how likely
each proposal is personal data.  A logistic regression is trained on these likelihoods,
with the votes, the kind and the length as features, and decides on the proposals.

All of it runs in built-in expressions on the executors.  Only the counts of equal votes,
at most a few hundred rows, reach the driver, where both models are fitted.

Defined results: null and empty texts have no spans; repeated rows are each searched;
without any proposals nothing is trained.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import free_name
from ledgerlake.llm.spans import SPANS, before, in_order, let, matches, overlaps, pieces

KINDS = ["email", "ip", "card", "phone", "secret"]

# The quantifiers don't give back what they took (++), which keeps long texts linear.
# \G lets an address begin right behind the one before.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
LOCAL_PHONE = r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])"
SECRET = r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_-]{24,}+"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Characters before a span in which the context labeler looks for its words.
CONTEXT = 32
CONTEXT_FOR = {
    "card": "card|visa|mastercard|amex|credit|debit|iban|account|konto|carte|tarjeta",
    "phone": r"call|phone|tel|mobile|fax|cell|anruf|appel|llam",
    "secret": "token|secret|password|passwd|api|key|bearer|auth",
}
CONTEXT_AGAINST = "isbn|issn|doi|version|figure|page|total|sum|serial|sha|commit|checksum|digest|http"
#: First digits of the payment card networks, North American area codes, and prefixes of access keys.
GAZETTEER = {"card": "^[3-6]", "phone": r"^\(?[2-9]", "secret": "^(?:[0-9a-f]{32,}|sk-|pk_|ghp_|xox|AKIA|AIza)"}
SHAPE = {
    "card": r"^(?:[0-9]{15,16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})$",
    "phone": r"^(?:\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4})$",
    "secret": r"^(?=.*[0-9].*[0-9].*[0-9])(?=.*[A-Za-z].*[A-Za-z].*[A-Za-z])",
}
VOTES = ["shape", "gazetteer", "context"]

def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Is the last digit the check digit of the others?"""

    def add(total: Column, digit: Column, place: Column) -> Column:
        double = digit * F.when(place % 2 == 1, 2).otherwise(1)
        return total + double - F.when(double > 9, 9).otherwise(0)

    def check(number: Column) -> Column:
        places = F.sequence(F.lit(0), F.length(number) - 1)
        return F.aggregate(places, F.lit(0), lambda t, i: add(t, F.substring(number, i + 1, F.lit(1)).cast("int"), i)) % 10 == 0

    return let(F.reverse(digits(value)), check)


def _votes(parts: Column, span: Column) -> Column:
    """The span with the three votes: 1 for personal data, 0 against, -1 for none."""

    def by_kind(patterns: dict[str, str], of: Column) -> Column:
        out = F.lit(False)
        for kind, pattern in patterns.items():
            out = F.when(span["kind"] == kind, of.rlike(pattern)).otherwise(out)
        return out

    context = F.lower(before(parts, span["start"], CONTEXT))
    return F.struct(
        *(span[c].alias(c) for c in ("kind", "start", "end")),
        by_kind(SHAPE, span["value"]).cast("int").alias("shape"),
        by_kind(GAZETTEER, span["value"]).cast("int").alias("gazetteer"),
        F.when(by_kind(CONTEXT_FOR, context), 1).when(context.rlike(CONTEXT_AGAINST), 0).otherwise(-1).alias("context"),
        F.least(F.floor((span["end"] - span["start"]) / 8), F.lit(8)).cast("int").alias("length"),
    )


def estimate_reliability(counts: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """How likely each combination of votes is personal data, by expectation-maximisation.

    ``counts`` are ``(votes, number of spans)`` of one kind.  Each labeler has a rate of
    votes for among true and among false spans, which start at 0.8 and 0.2.
    """
    width = len(counts[0][0])
    share, for_true, for_false = 0.5, [0.8] * width, [0.2] * width
    likely = [0.5] * len(counts)
    for _ in range(rounds):
        for i, (votes, _) in enumerate(counts):
            true, false = share, 1 - share
            for v, t, f in zip(votes, for_true, for_false, strict=True):
                if v >= 0:
                    true, false = true * (t if v else 1 - t), false * (f if v else 1 - f)
            likely[i] = true / (true + false)
        total = sum(n for _, n in counts)
        share = (1 + sum(p * n for p, (_, n) in zip(likely, counts, strict=True))) / (2 + total)
        for j in range(width):
            seen = [(p, v[j], n) for p, (v, n) in zip(likely, counts, strict=True) if v[j] >= 0]
            # Counted with the starting rates as ten earlier spans, so no rate becomes 0 or 1.
            for_true[j] = (8 + sum(p * v * n for p, v, n in seen)) / (10 + sum(p * n for p, v, n in seen))
            for_false[j] = (2 + sum((1 - p) * v * n for p, v, n in seen)) / (10 + sum((1 - p) * n for p, v, n in seen))
    return likely


def _features(row) -> list[str]:
    return [f"kind={row['kind']}", f"length={row['length']}", *(f"{v}={row[v]}" for v in VOTES)]


def train_span_classifier(votes: DataFrame, rounds: int = 300) -> dict[str, float]:
    """Weights of a logistic regression on the features of ``votes(kind, length, shape, gazetteer, context)``."""
    rows = votes.groupBy("kind", "length", *VOTES).count().collect()  # at most a few hundred combinations
    examples = []
    for kind in sorted({r.kind for r in rows}):
        own = sorted((r for r in rows if r.kind == kind), key=lambda r: tuple(r))
        likely = estimate_reliability([(tuple(r[v] for v in VOTES), r["count"]) for r in own])
        examples += [(_features(r), p, r["count"]) for r, p in zip(own, likely, strict=True)]
    weights = {f: 0.0 for features, _, _ in examples for f in features}
    total = sum(n for _, _, n in examples)
    for _ in range(rounds):
        step = dict.fromkeys(weights, 0.0)
        for features, likely, n in examples:
            error = likely - 1 / (1 + math.exp(-sum(weights[f] for f in features)))
            for f in features:
                step[f] += error * n / total
        weights = {f: w + 2 * step[f] for f, w in weights.items()}
    return weights


def find_personal_data(docs: DataFrame, text: str = "text", base: str = "base", spans: str = "spans") -> DataFrame:
    """``docs`` without its text, with two lists of ``(kind, start, end)`` sorted by start and kind.

    ``base`` has the spans of the strict patterns, ``spans`` these and the accepted proposals;
    a name that ``docs`` has already gets underscores.
    """
    found, votes = free_name(docs, "found"), free_name(docs, "votes")
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    base, spans = free_name(docs, base), free_name(docs, spans)
    value = F.coalesce(F.col(text), F.lit(""))
    nothing = F.array().cast(SPANS)
    has_digit = value.rlike("[0-9]")

    def where(needed: Column, pattern: str, kind: str) -> Column:
        return F.when(needed, matches(value, pattern, kind)).otherwise(nothing)

    def n_digits(s: Column) -> Column:
        return F.length(digits(s["value"]))

    raw = docs.withColumn(found, F.struct(
        where(value.contains("@"), EMAIL, "email").alias("email"),
        F.filter(where(has_digit & value.contains("."), IP, "ip"), lambda s: s["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")).alias("ip"),
        where(has_digit, CARD, "card").alias("numbers"),
        F.filter(where(value.contains("+"), PHONE, "phone"), lambda s: n_digits(s).between(10, 15)).alias("phone"),
        F.concat(where(has_digit, LOCAL_PHONE, "phone"), where(has_digit, SECRET, "secret")).alias("more"),
    ))
    raw = raw.withColumn(found, F.col(found).withField("card", F.filter(F.col(found)["numbers"], lambda s: passes_luhn(s["value"]))))
    parts = F.col(found)
    strict = [parts[kind] for kind in ("email", "ip", "card", "phone")]

    def is_open(span: Column) -> Column:
        taken = F.lit(False)
        for spans_ in strict:
            taken = taken | overlaps(spans_, span)
        return ~taken

    open_ = F.filter(F.concat(parts["numbers"], parts["more"]), is_open)

    def judged(spans: Column) -> Column:
        """The spans with their votes; the text is only cut up for those that have any."""
        text_parts = F.when(F.size(spans) > 0, pieces(value))
        return let(text_parts, lambda parts: F.transform(spans, lambda s: _votes(parts, s)))

    proposed = raw.select(*rest, F.concat(*strict).alias(base), let(open_, judged).alias(votes)).checkpoint()

    weights = train_span_classifier(proposed.select(F.explode(votes).alias("v")).select("v.*"))

    def accepted(span: Column) -> Column:
        score = F.lit(0.0)
        for feature, weight in weights.items():
            name, _, at = feature.partition("=")
            score += F.when(span[name].cast("string") == at, weight).otherwise(0.0)
        return score > 0

    def plain(list_: Column) -> Column:
        return F.transform(list_, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    everything = F.concat(plain(F.col(base)), plain(F.filter(votes, accepted)))
    return proposed.select(*rest, in_order(F.col(base), KINDS).alias(base), in_order(everything, KINDS).alias(spans))
