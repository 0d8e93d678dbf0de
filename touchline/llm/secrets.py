"""Secrets in texts: credential patterns and strings of high windowed entropy, as SQL expressions.

Every match of a pattern is placed by the lengths of the texts between matches. Candidate strings are
then read character by character: a window slides over the string, the counts of its characters are
updated by the one that enters and the one that leaves, and with them the window's Shannon entropy.
Each class of characters (hexadecimal digits, base64) has its own threshold, and a secret reaches to the separators
around its windows. An allow-list of known harmless shapes suppresses candidates; harmless words and numbers between
separators count as one repeated character, so that links and hyphenated titles are no secrets but a key inside a link is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"
SHORTEST_VALUE = 8

# Unbroken strings with a digit and a letter, long enough for a window.
WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "0123456789abcdefABCDEFghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_=-"
HEX_BITS, BASE64_BITS = 3.0, 3.8
ALLOWED = r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$|^[a-z]+([/_-][a-z]+)*[/_-]?[0-9]{1,4}$"
PLACEHOLDER = "(?i:example|sample|dummy|placeholder|changeme|x{6}|0{8}|0123456789|abcdefgh)"
# Each character of the words, numbers and placeholders between separators, as in paths and hyphenated titles.
PLAIN = (rf"(?:(?<![A-Za-z0-9])(?=(?:[A-Z]?[a-z]+(?:[A-Z][a-z]{{2,}})*|[A-Z]+|[0-9]+|[A-Za-z0-9]*{PLACEHOLDER}[A-Za-z0-9]*)(?![A-Za-z0-9]))"
         r"|(?<=[A-Za-z0-9])\G)[A-Za-z0-9]")
PART, SEPARATORS = "^[A-Za-z0-9+=]*", "^[/_-]*"
KINDS = ("assign", "access", "hex", "entropy")
SPAN = "array<struct<start: int, rank: int, end: int, secret: int>>"


def _spans(text: Column, pattern: str, rank: int, secret: Column | None = None) -> Column:
    """(start, rank, end, start of the secret part) of each match. ``secret``: its length by the match ``_m``."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        value = F.length(F.regexp_extract(pair["match"], pattern, 1)) if secret is not None else F.length(pair["match"])
        one = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), (end - value).alias("secret")))
        return F.when(pair["match"].isNull(), acc).otherwise(F.struct(end.alias("at"), F.concat(acc["spans"], one).alias("spans")))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    found = F.aggregate(pairs, empty, step, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def _log_term(count: Column) -> Column:
    """count * log2(count), from a table."""
    return F.array(*(F.lit(k * math.log2(k) if k else 0.0) for k in range(WINDOW + 2)))[count]


def windows_above(codes: Column, bits: Column) -> Column:
    """first and last: where the first and the last window with an entropy of ``bits`` or more begin (from 0); last is -1 without one.

    ``codes``: the place in ALPHABET of each character, from 1.
    """
    size = F.lit(WINDOW)

    def step(acc: Column, at: Column) -> Column:
        new, old = F.get(codes, at - 1), F.coalesce(F.get(codes, at - size - 1), F.lit(0))
        more, less = F.element_at(acc["counts"], new), F.when(old > 0, F.element_at(acc["counts"], F.greatest(old, F.lit(1)))).otherwise(F.lit(0))
        changed = _log_term(more + 1) - _log_term(more) + F.when(old > 0, _log_term(less - 1) - _log_term(less)).otherwise(F.lit(0.0))
        terms = acc["terms"] + F.when(new == old, F.lit(0.0)).otherwise(changed)
        counts = F.transform(acc["counts"], lambda n, k: n + (k + 1 == new).cast("int") - (k + 1 == old).cast("int"))
        high = (at >= size) & (math.log2(WINDOW) - terms / WINDOW >= bits)
        return F.struct(counts.alias("counts"), terms.alias("terms"),
                        F.when(high & (acc["last"] < 0), at - size).otherwise(acc["first"]).alias("first"),
                        F.when(high, at - size).otherwise(acc["last"]).alias("last"))

    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("terms"), F.lit(0).alias("first"), F.lit(-1).alias("last"))
    return F.aggregate(F.sequence(F.lit(1), F.size(codes)), start, step, lambda acc: F.struct(acc["first"].alias("first"), acc["last"].alias("last")))


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _entropy_spans(text: Column) -> Column:
    """Spans of candidate strings, from the separator before the first window of high entropy to the one behind the last."""
    def reaching(plain: Column, found: Column) -> Column:
        """From the window's edges over separators inwards, or else to the next separators outwards."""
        part = lambda from_edge, pattern: F.length(F.regexp_extract(from_edge, pattern, 0))
        begin, end = found["first"], found["last"] + WINDOW
        upto = lambda at: F.reverse(F.call_function("substring", plain, F.lit(1), at))
        since = lambda at: F.call_function("substring", plain, at + 1, F.length(plain))
        return F.when(found["last"] >= 0, F.struct(
            _once(part(since(begin), SEPARATORS), lambda n: F.when(n > 0, begin + n).otherwise(begin - part(upto(begin), PART))).alias("first"),
            _once(part(upto(end), SEPARATORS), lambda n: F.when(n > 0, end - n).otherwise(end + part(since(end), PART))).alias("end")))

    def searched(string: Column) -> Column:
        bits = F.when(string.rlike("^[0-9a-fA-F]+$"), F.lit(HEX_BITS)).otherwise(F.lit(BASE64_BITS))
        read = _once(F.regexp_replace(string, PLAIN, "-"), lambda plain: F.struct(
            plain.alias("plain"), bits.alias("bits"), F.transform(F.split(plain, ""), lambda c: F.call_function("instr", F.lit(ALPHABET), c)).alias("codes")))
        return _once(read, lambda r: _once(windows_above(r["codes"], r["bits"]), lambda found: reaching(r["plain"], found)))

    def narrowed(span: Column) -> Column:
        string = F.call_function("substring", text, span["start"] + 1, span["end"] - span["start"])
        found = _once(string, lambda s: F.when(~s.rlike(ALLOWED), searched(s)))
        return _once(found, lambda f: F.struct((span["start"] + f["first"]).alias("start"), span["rank"].alias("rank"), (span["start"] + f["end"]).alias("end"),
                                               (span["start"] + f["first"]).alias("secret")))

    return F.filter(F.transform(_spans(text, CANDIDATE, 3), narrowed), lambda s: s["end"].isNotNull())


def with_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with the spans of secrets in ``text``: (start, rank, end, secret), sorted.

    rank numbers ``KINDS``; start and end (exclusive) count code points; secret is where the value
    begins. Patterns match leftmost without overlap, each kind by itself; an assigned value of fewer
    than 8 characters is none. Entropy adds spans that reach beyond every pattern match; they may
    overlap matches. Null and empty texts have no spans.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(_spans(content, ASSIGNMENT, 0, F.lit(True)), lambda s: s["end"] - s["secret"] >= SHORTEST_VALUE)
    known = F.concat(assigned, _spans(content, ACCESS_KEY, 1), _spans(content, HEX_RUN, 2))

    def merged(both: Column) -> Column:
        fresh = F.filter(both["strings"], lambda e: ~F.exists(both["known"], lambda s: (s["start"] <= e["start"]) & (e["end"] <= s["end"])))
        return F.sort_array(F.concat(both["known"], fresh))

    return docs.withColumn(into, _once(F.struct(known.alias("known"), _entropy_spans(content).alias("strings")), merged))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind[s["rank"]], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every secret value replaced by ``mask``; overlapping values are replaced together."""
    def step(acc: Column, span: Column) -> Column:
        before = F.call_function("substring", text, acc["at"] + 1, span["secret"] - acc["at"])
        joined = F.when(span["secret"] >= acc["at"], F.concat(acc["out"], before, F.lit(mask))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), joined.alias("out"))

    by_value = F.array_sort(spans, lambda a, b: F.when(a["secret"] < b["secret"], -1).when(a["secret"] > b["secret"], 1).otherwise(0))
    rest = lambda acc: F.concat(acc["out"], F.call_function("substring", text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(by_value, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest)).otherwise(text)
