"""Quality rules learned from labelled text statistics, as ordered SQL conditions.

Sequential covering: each rule is a conjunction of thresholds that rejects documents. It grows on
two thirds of the labelled documents by the threshold with the largest information gain, is pruned
on the last third from its end, and takes the documents that it covers out of the next rule's sight.
Learning stops when a rule no longer holds on the pruning part. The result is a decision list: one
CASE expression that a person can read, and that Spark evaluates without Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.store import stored

BLANKS = r"[\x20\x09-\x0D]+"
FEATURES = ("word_length", "symbol_share", "upper_share", "line_share", "repeat_share", "lone_share")
STEPS = 24
# A rule is kept if this share of what it rejects on the pruning part is labelled 0, and with at least so many.
PRECISION, SUPPORT = 0.8, 5


def text_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with the statistics of every whole text (a null text counts as empty).

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that equal an
    earlier line), n_repeat_words (words in runs of three that occur at least twice, first included),
    n_upper (A to Z) and n_lone (words of one character that is no letter or digit).
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(*keep, content.alias("_text"), F.array_remove(F.split(content, BLANKS, -1), "").alias("_words"))
    lines = F.filter(F.split("_text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    run = lambda i: F.struct(F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("run"), i.alias("at"))
    runs = F.when(F.size("_words") > 2, F.sort_array(F.transform(F.sequence(F.lit(0), F.size("_words") - 3), run)))
    rows = rows.select(*keep, "_text", "_words", lines.alias("_lines"), runs.alias("_runs"))
    twin = lambda x, i: (F.get("_runs", i - 1)["run"] == x["run"]) | (F.get("_runs", i + 1)["run"] == x["run"])
    repeated = F.sort_array(F.transform(F.filter("_runs", lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x["at"]))
    covered = F.aggregate(repeated, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda acc, at: F.struct(
        (acc["n"] + at + 3 - F.greatest(at, acc["end"])).alias("n"), (at + 3).alias("end")), lambda acc: acc["n"])
    count = lambda column: column.cast("long")
    without = lambda pattern: F.length(F.regexp_replace("_text", pattern, ""))
    return rows.select(
        *keep, count(F.size("_words")).alias("n_words"), count(F.length(F.array_join("_words", ""))).alias("word_chars"),
        count(F.length("_text") - without(r"[#*$%&|<>]+")).alias("n_symbols"), count(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        count(F.coalesce(covered, F.lit(0))).alias("n_repeat_words"), count(F.length("_text") - without("[A-Z]+")).alias("n_upper"),
        count(F.size(F.filter("_words", lambda w: (F.length(w) == 1) & ~w.rlike(r"[\p{L}\p{N}]")))).alias("n_lone"))


def features() -> dict[str, Column]:
    """What rules may compare: sizes per word and shares."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    shares = (F.col("word_chars") / words, F.col("n_symbols") / chars, F.col("n_upper") / chars, F.col("n_dup_lines") / words,
              F.col("n_repeat_words") / words, F.col("n_lone") / words)
    return dict(zip(FEATURES, shares, strict=True))


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def column(self) -> Column:
        share = features()[self.feature]
        return share >= self.value if self.above else share < self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.value:.6g}"


Rule = tuple[Threshold, ...]


def _holds(rule: Rule) -> Column:
    out = F.lit(True)
    for part in rule:
        out &= part.column()
    return out


def _bits(low: int, high: int) -> float:
    return -math.log2(low / (low + high)) if low else 0.0


def _best(rows: DataFrame, edges: dict[str, list[float]], rule: Rule) -> Threshold | None:
    """The threshold that gains most on the rows that ``rule`` covers: one aggregate over them."""
    def step(name: str) -> Column:
        share = features()[name]
        return F.size(F.filter(F.array(*map(F.lit, edges[name])), lambda edge: edge <= share))

    steps = F.array(*(F.struct(F.lit(k).alias("feature"), step(name).alias("step")) for k, name in enumerate(FEATURES)))
    table = {(r[0], r[1], r[2]): r[3] for r in rows.filter(_holds(rule)).select("label", F.explode(steps).alias("s"))
             .groupBy("s.feature", "s.step", "label").agg(F.count("*")).collect()}
    all_low, all_high = (sum(n for (f, _, y), n in table.items() if f == 0 and y == label) for label in (0, 1))
    best, gain = None, 1e-9
    for k, name in enumerate(FEATURES):
        low = high = 0
        for step, edge in enumerate(edges[name]):  # rows below the edge have counted ``step`` edges or fewer
            low, high = low + table.get((k, step, 0), 0), high + table.get((k, step, 1), 0)
            for above, a, b in ((False, low, high), (True, all_low - low, all_high - high)):
                if a and (found := a * (_bits(all_low, all_high) - _bits(a, b))) > gain:
                    best, gain = Threshold(name, above, edge), found
    return best


def _pruned(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The beginning of ``rule`` with the best balance on ``rows``, and how many of each label it covers."""
    counts = rows.agg(*(F.coalesce(F.sum((_holds(rule[:k]) & (F.col("label") == y)).cast("int")), F.lit(0)) for k in range(1, len(rule) + 1) for y in (0, 1))).first()
    ways = [(rule[:k + 1], counts[2 * k], counts[2 * k + 1]) for k in range(len(rule))]
    return max(ways, key=lambda w: ((w[1] - w[2]) / max(1, w[1] + w[2]), w[1]))


def learn_rules(statistics: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", most_rules: int = 12,
                longest: int = 3) -> list[Rule]:
    """Rules that reject documents labelled 0, in order, from all rows of ``statistics`` with a label.

    Several labels of a key count as their majority; null keys and labels are ignored. Without
    documents of both labels there are no rules. ``most_rules`` and ``longest`` (conditions in a rule)
    bound the list's length, so that people can read it; they don't bound the rows it learns from.
    """
    known = labels.filter(F.col(label).isNotNull()).groupBy(F.col(key).alias("_key")).agg((F.avg(label) >= 0.5).cast("int").alias("label"))
    rows = statistics.join(known, F.col(key) == F.col("_key")).drop("_key")
    rows = stored(rows.withColumn("pruning", F.pmod(F.xxhash64(key), F.lit(3)) == 0), "labelled")
    shares = features()
    cuts = rows.groupBy("label").agg(*(F.percentile_approx(shares[name], [k / STEPS for k in range(1, STEPS)], 10_000).alias(name) for name in FEATURES)).collect()
    if len(cuts) < 2:
        return []
    edges = {name: sorted({float(x) for r in cuts for x in r[name]}) for name in FEATURES}
    rules: list[Rule] = []
    while len(rules) < most_rules:
        growing, rule = rows.filter(~F.col("pruning")), ()
        while len(rule) < longest and (part := _best(growing, edges, rule)):
            rule += (part,)
        if not rule:
            break
        rule, low, high = _pruned(rows.filter("pruning"), rule)
        if low < SUPPORT or low < PRECISION * (low + high):
            break
        rules.append(rule)
        rows = rows.filter(~_holds(rule))
    return rules


def decision_list(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a row, from 1; null for rows that all rules pass."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(_holds(rule), F.lit(number)).otherwise(out)
    return out


def judged(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, the statistics, base_failed, rule, kept) for every row of ``docs``.

    base_failed: fewer than 50 words, or more than half of them in repeated runs. kept: neither that
    nor rejected by a learned rule, whose number is in ``rule``. Repeated rows stay separate; null and
    empty texts fail; an empty table gives no rows.
    """
    rows = stored(text_statistics(docs, [key], text), "statistics")
    rule = decision_list(learn_rules(rows, labels, key=key))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.withColumns({"base_failed": failed, "rule": rule}).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
