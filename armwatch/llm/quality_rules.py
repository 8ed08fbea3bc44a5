"""Rule-based text quality with a short-circuit cascade.

``text_measures`` adds the counts that the rules use.  ``order_rules`` runs every
rule alone over a small sample, times it and counts what it rejects, and sorts the
rules by rejected rows per second, so that most bad texts meet their rule early
and the remaining rules are never evaluated for them.  The order changes the
speed, never the verdict.

Defined results: a null text counts as empty and has zero words, so the length
rule rejects it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armwatch.llm.columns import ASCII_UPPER, SPACE, SPACE_CHARS, bind, count_chars

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
WINDOW = 3
SAMPLE_ROWS = 500


@dataclass(frozen=True)
class Rule:
    """``rejects`` is an SQL condition over the measures and ``text``."""

    name: str
    rejects: str


def _count_sql(chars: str) -> str:
    return f"(char_length(text) - char_length(translate(text, '{chars}', '')))"


#: Rules on top of the length and repetition limits.  Each is far outside what prose shows.
RULES = (
    Rule("symbols", "n_symbols > 0.3 * n_words"),
    Rule("repeated_lines", f"n_dup_lines > 3 + 0.3 * {_count_sql(chr(10))}"),
    Rule("word_length", "NOT word_chars BETWEEN 2 * n_words AND 20 * n_words"),
    Rule("exclamations", f"{_count_sql('!')} > 0.3 * n_words"),
    Rule("capitals", f"{_count_sql(ASCII_UPPER)} > 0.5 * word_chars"),
)


def _repeated_words(hashes: Column) -> Column:
    """Words inside three-word windows that occur twice or more; ``hashes`` has a hash per word."""
    windows = F.when(F.size(hashes) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - WINDOW),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))

    def count(keys: Column) -> Column:
        placed = F.array_sort(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(bind(placed, covered))

    def covered(order: Column) -> Column:
        same = lambda x, i, j: F.coalesce(F.get(order, j)["key"] == x["key"], F.lit(False))
        repeated = F.filter(order, lambda x, i: F.when(i > 0, same(x, i, i - 1)).otherwise(F.lit(False)) | same(x, i, i + 1))
        return bind(F.array_sort(F.transform(repeated, lambda x: x["at"])), spanned)

    def spanned(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return bind(windows, count).cast("long")


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are separated by ASCII white space.  Lines and windows are compared by
    64-bit hash within one text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, SPACE + "+"), lambda w: w != "")
    lines = F.transform(F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE_CHARS, "") != ""),
                        lambda line: F.xxhash64(line))
    return docs.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w))).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.translate(text, SPACE_CHARS, "")).cast("long"),
        "n_symbols": count_chars(text, SYMBOLS),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words")),
    }).drop("_words")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))


def order_rules(sample: DataFrame, rules: tuple[Rule, ...]) -> list[Rule]:
    """``rules`` by rows rejected per second on ``sample``, best first; ties keep their order."""
    sample = sample.persist()
    try:
        sample.count()
        gain = {}
        for rule in rules:
            began = time.perf_counter()
            rejected = sample.where(rule.rejects).count()
            gain[rule.name] = rejected / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def judge_quality(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES,
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and ``kept``.

    Only the order of the
    rules comes from the sample of ``sample_rows`` rows; every row is judged.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    ordered = order_rules(text_measures(docs.limit(sample_rows), text_col).withColumn("text", text), rules)
    measured = text_measures(docs, text_col).withColumn("_row_text", F.col(text_col)).withColumn("text", text)
    cascade = reduce(lambda any_, rule: any_ | F.expr(rule.rejects), ordered, base_failed())
    judged = measured.withColumns({"base_failed": base_failed(), "kept": ~cascade})
    return judged.withColumn(text_col, F.col("_row_text")).drop("_row_text", *({"text"} - set(docs.columns)))
