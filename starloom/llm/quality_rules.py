"""Keep or drop documents by a learned list of readable rules over text statistics.

Rules are learned by sequential covering. A rule for bad documents starts empty and grows by the
threshold on one statistic that tells bad from good best, again and again, until it covers no good
document. It is then pruned on documents that it didn't grow on. What it covers is set aside, and the next
rule is learned on the rest. The list becomes one conditional expression, so documents are judged by
DataFrame functions alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import sampled_texts, texts_of

# Labelled documents of each class that rules are learned from, at most.
TRAINING_ROWS = 4000
# Rules in a list and conditions in a rule, at most.
MAX_RULES = 12
MAX_CONDITIONS = 4
# A pruned rule must be right about this share of the documents that it didn't grow on.
LEAST_PRECISION = 0.9
WINDOW_WORDS = 5
FEWEST_WORDS = 10
MOST_REPEATED = 20  # per cent of words

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_MARKS = ".,;:!?"


@dataclass(frozen=True)
class Condition:
    """A statistic's bound: at least the threshold if ``above``, less than it otherwise."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, examples: np.ndarray) -> np.ndarray:
        return (examples[:, RULE_STATISTICS.index(self.statistic)] >= self.threshold) == self.above

    def column(self) -> Column:
        value, bound = F.col(self.statistic), F.lit(self.threshold)
        return value >= bound if self.above else value < bound


Rule = tuple[Condition, ...]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found at least twice."""
    def covered(windows: Column) -> Column:
        def starts(ordered: Column) -> Column:
            def twice(window: Column, i: Column) -> Column:
                return (F.coalesce(F.get(ordered, i - 1)["hash"] == window["hash"], F.lit(False))
                        | F.coalesce(F.get(ordered, i + 1)["hash"] == window["hash"], F.lit(False)))

            return F.sort_array(F.transform(F.filter(ordered, twice), lambda w: w["start"]))

        def words_from(found: Column) -> Column:
            new = F.transform(found, lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(found, i + 1) - at, F.lit(WINDOW_WORDS))))
            return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        # Most texts repeat no window, which is cheaper to see without sorting.
        return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long"))
                .otherwise(_let(_let(ordered, starts), words_from)))

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))
    return F.when(F.size(words) < WINDOW_WORDS, F.lit(0).cast("long")).otherwise(_let(hashes, covered))


def statistics(documents: DataFrame, *keep: str) -> DataFrame:
    """Counts and shares of every whole text: doc_id, the columns ``keep``, and the statistics below.

    Words are what stands between spaces and the control characters 0x09 to 0x0D. Counts: n_words, word_chars
    (characters in words), n_symbols (``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier
    one), n_repeat_words (words in five-word windows found at least twice). Shares: word_length,
    symbols_per_word, marks_per_word, capital_share, repeated_share, repeated_lines and distinct_share. A null
    text has no words, and everything is zero where there are none.
    """
    def without(text: Column, characters: str) -> Column:
        return F.length(F.translate(text, characters, ""))

    text, words = F.col("text"), F.col("words")
    split = (documents.withColumn("text", F.coalesce("text", F.lit("")))
             .select("doc_id", *keep, "text", F.array_remove(F.split("text", r"[ \t-\r]+"), "").alias("words")))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, _SPACE, "")) > 0)
    counts = F.struct(
        F.size(words).cast("long").alias("n_words"), without(text, _SPACE).cast("long").alias("word_chars"),
        (F.length(text) - without(text, _SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length(text) - without(text, _MARKS)).alias("marks"), F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("capitals"),
        _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        F.size(F.array_distinct(words)).alias("distinct"), _repeated_words(words).alias("n_repeat_words"))
    # As generated rows, counts are made once: filters on them don't move below and repeat them for every word.
    counted = split.select("doc_id", *keep, F.explode(F.array(counts)).alias("_c")).select("doc_id", *keep, "_c.*")

    def share(part: str | Column, whole: str) -> Column:
        return F.coalesce(F.try_divide((F.col(part) if isinstance(part, str) else part).cast("double"), whole), F.lit(0.0))

    dup_lines = F.col("lines.all") - F.col("lines.distinct")
    return counted.select(
        "doc_id", *keep, "n_words", "word_chars", "n_symbols", dup_lines.cast("long").alias("n_dup_lines"), "n_repeat_words",
        share("word_chars", "n_words").alias("word_length"), share("n_symbols", "n_words").alias("symbols_per_word"),
        share("marks", "n_words").alias("marks_per_word"), share("capitals", "word_chars").alias("capital_share"),
        share("n_repeat_words", "n_words").alias("repeated_share"), share(dup_lines, "lines.all").alias("repeated_lines"),
        share("distinct", "n_words").alias("distinct_share"))


# What rules may set thresholds on.
RULE_STATISTICS = ("n_words", "word_length", "symbols_per_word", "marks_per_word", "capital_share", "repeated_share", "repeated_lines",
                   "distinct_share")


def base_failed() -> Column:
    """Documents that go whatever was learned: very short ones, and those that mostly repeat themselves."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _covers(rule: Rule, examples: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(examples) for c in rule] or [np.ones(len(examples), dtype=bool)])


def _best_condition(bad: np.ndarray, good: np.ndarray) -> Condition | None:
    """The condition with the greatest information gain, its threshold halfway between two neighbouring values."""
    examples, is_bad = np.concatenate((bad, good)), np.arange(len(bad) + len(good)) < len(bad)
    before = np.log2(len(bad) / len(examples))
    best, most = None, 1e-9
    for column, name in enumerate(RULE_STATISTICS):
        order = np.argsort(examples[:, column], kind="stable")
        values = examples[order, column]
        borders = np.flatnonzero(np.diff(values)) + 1
        if not len(borders):
            continue
        bad_below = np.cumsum(is_bad[order])[borders - 1]
        for above, b, n in ((True, len(bad) - bad_below, len(examples) - borders), (False, bad_below, borders)):
            gains = b * (np.log2(np.maximum(b, 1) / n) - before)
            if gains.max() > most:
                at, most = borders[gains.argmax()], gains.max()
                best = Condition(name, above, float((values[at - 1] + values[at]) / 2))
    return best


def _grow(bad: np.ndarray, good: np.ndarray) -> Rule:
    """Add the best condition until no good document is covered."""
    rule: Rule = ()
    while len(bad) and len(good) and len(rule) < MAX_CONDITIONS:
        best = _best_condition(bad, good)
        if best is None:
            break
        rule += (best,)
        bad, good = bad[best.holds(bad)], good[best.holds(good)]
    return rule


def _prune(rule: Rule, bad: np.ndarray, good: np.ndarray) -> tuple[Rule, float]:
    """The beginning of the rule that tells bad from good best on other documents, and how often it is right there."""
    worth = []
    for n in range(1, len(rule) + 1):
        b, g = (int(_covers(rule[:n], side).sum()) for side in (bad, good))
        worth.append(((b - g) / (b + g), -n, b / (b + g)) if b else (-1.0, -n, 0.0))
    _, shorter, precision = max(worth)
    return rule[:-shorter], precision


def cover(bad: np.ndarray, good: np.ndarray) -> list[Rule]:
    """An ordered list of rules for bad documents; every third document of each class is for pruning.

    Both classes are matrices with a column for each of RULE_STATISTICS.
    """
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        kept_back = [np.arange(len(side)) % 3 == 2 for side in (bad, good)]
        rule = _grow(bad[~kept_back[0]], good[~kept_back[1]])
        if not rule:
            break
        rule, precision = _prune(rule, bad[kept_back[0]], good[kept_back[1]])
        if precision < LEAST_PRECISION:
            break
        rules.append(rule)
        bad, good = bad[~_covers(rule, bad)], good[~_covers(rule, good)]
    return rules


def learn(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[Rule]:
    """Rules for bad documents from ``labels`` (doc_id, label), where 0 marks bad ones and 1 good ones.

    At most ``rows`` documents of each label are looked at; the driver gets their statistics only. Without
    documents of both labels there are no rules.
    """
    texts = sampled_texts(documents, labels.filter(F.col("label").isin(0, 1)).dropDuplicates(["doc_id"]), rows)
    found = statistics(texts, "label").filter(~base_failed()).orderBy(F.xxhash64("doc_id"), "doc_id")
    examples = np.array([tuple(r) for r in found.select("label", *RULE_STATISTICS).collect()], dtype=float).reshape(-1, 1 + len(RULE_STATISTICS))
    return cover(*(examples[examples[:, 0] == label, 1:] for label in (0, 1)))


def verdict(rules: list[Rule]) -> Column:
    """Whether a document stays: false at the first rule that covers it, true if none does."""
    found = F
    for rule in rules:
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        found = found.when(holds, F.lit(False))
    return found.otherwise(F.lit(True)) if rules else F.lit(True)


def judge(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every document's counts, whether it fails the fixed limits, and whether it is kept.

    Null and empty texts fail. Repeated rows give repeated results.
    """
    kept = F.when(base_failed(), F.lit(False)).otherwise(verdict(rules))
    return statistics(texts_of(documents)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                  base_failed().alias("base_failed"), kept.alias("kept"))
