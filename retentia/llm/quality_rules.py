"""Rule-based text quality: length, repetition, symbol, stop-word and line
ratios of every document, checked against one table of thresholds.

Measures and rules are Spark expressions in a single projection; nothing is
shuffled and no Python runs on the executors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_corpus

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Very common words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "als auch auf das dem den der die ein eine für im in ist mit nicht sich und von zu "
    "au avec dans de des du en est et la le les par pas pour que qui sur un une "
    "al con del el es las lo los no para por se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a document when ``low <= measure / per <= high``.

    A ratio over less than ``at_least`` of ``per`` is not judged: a share of a
    few words or lines says little."""

    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    at_least: int = 0

    def passes(self) -> Column:
        value = F.col(self.measure).cast("double")
        if self.per:
            value = value / F.greatest(F.col(self.per), F.lit(1))
        checks = []
        if self.low is not None:
            checks.append(value >= self.low)
        if self.high is not None:
            checks.append(value <= self.high)
        verdict = reduce(Column.__and__, checks)
        return (F.col(self.per) < self.at_least) | verdict if self.per else verdict


#: Every document must pass these; ``base_failed`` reports them.
BASE_RULES = (
    Rule("n_words", low=10),
    Rule("n_repeat_words", per="n_words", high=0.2),
)

#: Further rules that a kept document passes.
RULES = (
    Rule("word_chars", per="n_words", low=2, high=25),
    Rule("n_symbols", per="n_words", high=0.25),
    Rule("n_stop_words", per="n_words", low=0.02, at_least=50),
    Rule("n_dup_lines", per="n_lines", high=0.3, at_least=10),
)


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_RUN)).otherwise(
        F.array().cast("array<string>"))


def _window_hashes(words: str) -> Column:
    """One 64-bit hash per window of consecutive words. Windows are compared
    only within their document, so a false match needs two of its windows to
    collide: less than 1 in 10**9 for a document of 100,000 words."""
    count = F.size(words) - (WINDOW - 1)
    parts = lambda i: [F.get(F.col(words), i + k) for k in range(WINDOW)]
    return F.when(count > 0, F.transform(
        F.sequence(F.lit(0), count - 1), lambda i: F.xxhash64(*parts(i)))).otherwise(
        F.array().cast("array<bigint>"))


def _repeated_words(windows: str) -> Column:
    """Words inside windows that occur at least twice.

    Sorting (hash, position) puts equal windows side by side. Their positions,
    sorted again, each add the words up to the next one, at most a window."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    def starts(pairs: Column) -> Column:
        repeated = F.filter(pairs, lambda p, k: same(p, F.get(pairs, k + 1))
                            | same(p, F.get(pairs, F.when(k > 0, k - 1))))
        return F.sort_array(F.transform(repeated, lambda p: p["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(
                F.get(at, k + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n)

    # A one-element transform names an intermediate array, so that it is computed once.
    once = F.transform(F.transform(F.array(ordered), starts), covered)
    return F.when(F.size(windows) > F.size(F.array_distinct(windows)), F.get(once, F.lit(0))).otherwise(0)


def measure_quality(docs: DataFrame, text: str = "text", keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys`` and the quality measures of every row.

    Null text counts as empty: all measures are 0. Rows are judged one by one,
    so repeated rows give repeated results, and other columns are ignored."""
    body = F.coalesce(F.col(text), F.lit(""))
    step = docs.select(*keys, body.alias("__text"), _words(body).alias("__words"))
    step = step.withColumns({
        "__windows": _window_hashes("__words"),
        "__lines": F.filter(F.split("__text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0),
    })
    return step.select(
        *keys,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.translate("__text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("__text") - F.length(F.translate("__text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("__windows").cast("long").alias("n_repeat_words"),
        F.size("__lines").cast("long").alias("n_lines"),
        F.size(F.filter("__words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    )


def apply_rules(measured: DataFrame, base: tuple[Rule, ...] = BASE_RULES,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to a table of measures."""
    passes = lambda table: reduce(Column.__and__, (r.passes() for r in table), F.lit(True))
    return measured.withColumns({"base_failed": ~passes(base), "kept": passes(base) & passes(rules)})


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return apply_rules(measure_quality(read_corpus(spark, base_dir, "documents")))
