"""Leaked credentials in text: strong patterns, and parts that only count together.

Strong patterns find assigned secrets (``token = ...``), cloud access keys and long
hexadecimal strings; these spans always stand.  A credential is often spread over several
parts that are harmless alone: an access identifier (a user or client id), a secret without
a telling name, and the endpoint where both work.  Weak patterns find such parts, and each
one opens a scope, which reaches ``REACH`` characters to both sides but not across an empty
line.  An interval join links every weak part with the parts of another role in its scope:

* an identifier or an endpoint is reported when a secret lies in its scope,
* a secret without a name is reported when an identifier or an endpoint lies in its scope.

A part alone is never reported.  All of it runs in built-in expressions within each row.
The spans of a text are sorted, so the join is a binary search per part; nothing is
shuffled, and a text with very many parts takes little more than time in proportion.

Defined results: null and empty texts have no spans; repeated rows are each searched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import free_name
from ledgerlake.llm.spans import SPANS, count_before, in_order, let, matches, overlaps

STRONG = ["assign", "access", "hex"]
WEAK = ["identifier", "secret", "endpoint"]

# The quantifiers don't give back what they took (++), which keeps long texts linear.
_NAME = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGN = rf"""{_NAME}["']?+\x20*+[:=]\x20*+["']?+([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: Names under which accounts and keys are identified, with their value.
IDENTIFIER = (
    r"""(?<![A-Za-z0-9])(?i:(?:aws_)?access_?key(?:_?id)?|client_?id|user_?(?:name|id)?|login|account_?(?:name|id))"""
    r"""["']?+\x20*+[:=]\x20*+["']?+[A-Za-z0-9@._+-]{3,}+"""
)
#: Opaque strings of 16 characters or more that aren't part of a longer path or address.
SECRET = r"(?<![A-Za-z0-9+/_.@:%&?#-])[A-Za-z0-9+/_-]{16,}+={0,2}+(?![A-Za-z0-9.@:])"
#: Addresses of services, and hosts given by name.
ENDPOINT = (
    r"""(?:(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]{1,15}+://[^\s"'<>]++"""
    r"""|(?<![A-Za-z0-9])(?i:host(?:name)?|server|endpoint|base_?url)["']?+\x20*+[:=]\x20*+["']?+[A-Za-z0-9.:/-]{3,}+)"""
)
#: What a string needs besides its length to look drawn at random.
RANDOM = r"^(?=(?:[^0-9]*[0-9]){3})(?=(?:[^A-Za-z]*[A-Za-z]){3})"

#: Characters that the scope of a part reaches before and behind it.
REACH = 200
_BREAK = r"\n[\x20\t\r]*+(?=\n)"


def _linked(span: Column, others: list[Column], breaks: Column, reach: int) -> Column:
    """Does a span of ``others`` lie in the scope of ``span``?

    Each list is in order and its spans are apart, so the nearest one on either side decides.
    """
    def within(other: Column) -> Column:
        near = (other["start"] <= span["end"] + reach) & (other["end"] >= span["start"] - reach)
        return F.coalesce(near & (count_before(breaks, other["start"]) == count_before(breaks, span["start"])), F.lit(False))

    def nearest(spans: Column) -> Column:
        return let(count_before(spans, span["start"]), lambda n: within(F.get(spans, n - 1)) | within(F.get(spans, n)))

    return reduce(Column.__or__, map(nearest, others))


def find_credentials(docs: DataFrame, text: str = "text", base: str = "base", spans: str = "spans", reach: int = REACH) -> DataFrame:
    """``docs`` without its text, with two lists of ``(kind, start, end)`` sorted by start and kind.

    ``base`` has the spans of the strong patterns, ``spans`` these and the linked weak parts;
    a name that ``docs`` has already gets underscores.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    base, spans = free_name(docs, base), free_name(docs, spans)
    value = F.coalesce(F.col(text), F.lit(""))
    nothing = F.array().cast(SPANS)

    def where(needed: Column, pattern: str, kind: str) -> Column:
        return F.when(needed, matches(value, pattern, kind)).otherwise(nothing)

    named = value.contains("=") | value.contains(":")  # cheap to test, and most texts have neither
    assigned = named & value.rlike(_NAME)
    strong = F.struct(
        F.filter(where(assigned, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 6).alias("assign"),
        F.filter(where(value.contains("AKIA"), ACCESS, "access"), lambda s: F.length(s["value"]) >= 20).alias("access"),
        where(value.rlike(HEX), HEX, "hex").alias("hex"),
    )

    def weak_parts(strong: Column) -> Column:
        """The weak parts that no strong span covers."""
        def free(pattern: str, kind: str) -> Column:
            return F.filter(matches(value, pattern, kind), lambda s: ~(
                overlaps(strong["assign"], s) | overlaps(strong["access"], s) | overlaps(strong["hex"], s)))

        secrets = F.filter(free(SECRET, "secret"), lambda s: s["value"].rlike(RANDOM))
        return F.struct(free(IDENTIFIER, "identifier").alias("identifier"), secrets.alias("secret"),
                        free(ENDPOINT, "endpoint").alias("endpoint"), matches(value, _BREAK, "break").alias("breaks"))

    def linked_parts(strong: Column, weak: Column) -> Column:
        secrets = [strong["assign"], strong["hex"], weak["secret"]]
        places = [strong["access"], weak["identifier"], weak["endpoint"]]
        return F.concat(
            F.filter(F.concat(weak["identifier"], weak["endpoint"]), lambda s: _linked(s, secrets, weak["breaks"], reach)),
            F.filter(weak["secret"], lambda s: _linked(s, places, weak["breaks"], reach)),
        )

    # Without an identifier or an endpoint nothing can be linked, which spares most texts the rest.
    linkable = value.contains("AKIA") | (named & (value.rlike(IDENTIFIER) | value.rlike(ENDPOINT)))
    found = let(strong, lambda s: F.struct(
        F.concat(s["assign"], s["access"], s["hex"]).alias("base"),
        F.when(linkable, let(weak_parts(s), lambda w: linked_parts(s, w))).otherwise(nothing).alias("linked"),
    ))
    return docs.select(*rest, let(found, lambda f: F.struct(
        in_order(f["base"], STRONG).alias("base"), in_order(F.concat(f["base"], f["linked"]), STRONG + WEAK).alias("all"),
    )).alias(spans)).select(*rest, F.col(spans)["base"].alias(base), F.col(spans)["all"].alias(spans))
