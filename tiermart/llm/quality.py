"""Quality rules as a ledger of failure bits.

``ledger`` evaluates every rule once per document and stores the measurements
next to one integer whose bit *i* says that rule *i* failed. Policies are
versioned sets of rules, so applying one, or asking what a policy would keep
without one of its rules, only needs bitwise arithmetic on that integer and
never reads a text again.

Everything is built-in column arithmetic inside one scan: no shuffle, and a
document's work grows with its length (sorting at most once, and only in
documents that repeat a three-word window).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm.text import let, words

SYMBOLS = r"[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``fails`` maps a function giving a measurement's column to the failure condition."""

    name: str
    fails: Callable[[Callable[[str], Column]], Column]


#: A rule's place is its bit. Append new rules; never reorder, or stored ledgers change meaning.
RULES: tuple[Rule, ...] = (
    Rule("too_short", lambda m: m("n_words") < 50),
    Rule("repeated_words", lambda m: m("n_repeat_words") * 100 > m("n_words") * 50),
    Rule("symbols", lambda m: m("n_symbols") * 10 > m("n_words")),
    Rule("repeated_lines", lambda m: m("n_dup_lines") * 100 > m("n_lines") * 40),
    Rule("short_words", lambda m: m("word_chars") < m("n_words") * 3),
    Rule("long_words", lambda m: m("word_chars") > m("n_words") * 12),
)

#: Policies by version: the rules whose failure rejects a document.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "base": ("too_short", "repeated_words"),
    "v1": ("too_short", "repeated_words", "symbols", "repeated_lines", "short_words", "long_words"),
}


def policy_bits(policy: str | Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The failure bits that reject a document under a policy version or a list of rule names."""
    names = POLICIES[policy] if isinstance(policy, str) else policy
    places = {rule.name: place for place, rule in enumerate(rules)}
    return sum(1 << places[name] for name in set(names))


def _repeated_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are compared by a 64-bit hash. The places of the repeated ones, in
    order, say how many words they cover: each adds up to three, less its
    overlap with the next.
    """
    n = F.size(tokens)
    windows = F.transform(
        F.sequence(F.lit(0), n - 3),
        lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)),
    )

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts,
            lambda at, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - at, F.lit(3))),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def starts_by_sorting(hashes: Column) -> Column:
        def places(s: Column) -> Column:
            twice = F.filter(
                s,
                lambda x, k: F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.when(k > 0, F.get(s, k - 1)["h"]) == x["h"], F.lit(False)),
            )
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return let(F.sort_array(pairs), places)

    def repeated(hashes: Column) -> Column:
        # Most texts repeat few windows, if any; a look-up in those few is cheaper than sorting pairs.
        def by_values(values: Column) -> Column:
            some = F.filter(
                F.transform(hashes, lambda h, i: F.when(F.array_contains(values, h), i)), lambda i: i.isNotNull()
            )
            return let(F.when(F.size(values) <= 32, some).otherwise(starts_by_sorting(hashes)), covered)

        def doubles(s: Column) -> Column:
            return F.array_distinct(F.filter(s, lambda h, k: F.coalesce(F.get(s, k + 1) == h, F.lit(False))))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(F.sort_array(hashes), doubles), by_values)
        )

    return F.when(n < 3, F.lit(0)).otherwise(let(windows, repeated))


def measurements(text: Column) -> Column:
    """A struct of the measurements (``MEASURES``, all bigint) of one text; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        )

    def both(pair: Column) -> Column:
        return F.struct(
            pair["w"]["n_words"].alias("n_words"),
            pair["w"]["word_chars"].alias("word_chars"),
            pair["s"].alias("n_symbols"),
            pair["l"]["n_lines"].alias("n_lines"),
            pair["l"]["n_dup_lines"].alias("n_dup_lines"),
            pair["w"]["n_repeat_words"].alias("n_repeat_words"),
        )

    return let(
        F.struct(
            let(words(text), of_words).alias("w"),
            let(lines, of_lines).alias("l"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("s"),
        ),
        both,
    )


def ledger_column(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """A struct of the measurements and ``failed_rules``, the failure bits (bigint)."""

    def entry(m: Column) -> Column:
        bits = F.lit(0).cast("long")
        for place, rule in enumerate(rules):
            bits = bits.bitwiseOR(F.when(rule.fails(lambda name: m[name]), F.lit(1 << place)).otherwise(0).cast("long"))
        return F.struct(*[m[name].alias(name) for name in MEASURES], bits.alias("failed_rules"))

    return let(measurements(text), entry)


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``key``, the measurements and ``failed_rules`` of every row of ``docs``.

    One row out for each row in: repeated rows and NULL keys stay. A NULL or
    blank text has no words, and so fails ``too_short``. An empty table gives
    an empty ledger; other columns are not read.
    """
    return docs.select(F.col(key), ledger_column(F.col(text), rules).alias("entry")).select(key, "entry.*")


def passes(failed_rules: Column, policy: str | Sequence[str] = "v1", rules: Sequence[Rule] = RULES) -> Column:
    """True where none of the policy's rules failed."""
    return failed_rules.bitwiseAND(F.lit(policy_bits(policy, rules)).cast("long")) == 0


def ablations(entries: DataFrame, policy: str | Sequence[str] = "v1", rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each rule of a policy: documents it fails, and those only it rejects.

    Works on stored failure bits, first reduced to one row per combination of
    bits. Columns: ``rule``, ``failed``, ``only_rule`` (what would come back if
    the rule were dropped).
    """
    mask = policy_bits(policy, rules)
    combinations = entries.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("n"))
    active = [(rule.name, 1 << place) for place, rule in enumerate(rules) if mask & (1 << place)]
    bits = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(b).cast("long").alias("bit")) for n, b in active]))
    rows = combinations.select("failed_rules", "n", bits.alias("r"))
    failed = F.col("failed_rules").bitwiseAND(F.col("r.bit")) != 0
    alone = F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")) == F.col("r.bit")
    return rows.groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(alone, F.col("n"))), F.lit(0)).alias("only_rule"),
    )


def keep_good(docs: DataFrame, policy: str | Sequence[str] = "v1", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass a policy, with their columns unchanged."""
    return docs.filter(passes(ledger_column(F.col(text))["failed_rules"], policy))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of ``documents`` with the verdicts of the base policy and of the current one."""
    entries = ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(F.col("failed_rules"), "base")).alias("base_failed"),
        passes(F.col("failed_rules"), "v1").alias("kept"),
        "failed_rules", "n_lines",
    )
