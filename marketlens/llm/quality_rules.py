"""Quality rules kept in a ledger: each rule is evaluated once, policies are applied later.

`ledger` measures every document and stores one failure bit per rule beside the
measurements. A `Policy` is a versioned choice of rules; applying one, or asking what a
policy would keep without one of its rules, only looks at the bits and never at the
texts again. All work is column expressions, so it runs inside the scan of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import text as T

#: Characters of markup, tables and decoration.
SYMBOLS = "[#*$%&|<>]"
#: Words in a window whose repetition counts.
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A named test; `fails` turns the struct of measurements into a condition."""

    name: str
    fails: Callable[[Column], Column]


#: The order is the order of the bits, so new rules go at the end.
RULES = (
    Rule("few_words", lambda m: m["n_words"] < 20),
    Rule("repeated_words", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("exclamations", lambda m: 10 * m["n_exclamations"] > 3 * m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("stuttering", lambda m: 10 * m["n_stutters"] > 3 * m["n_words"]),
)


@dataclass(frozen=True)
class Policy:
    """A version of the verdict: documents that fail any of its rules are rejected."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        """The bits of this policy's rules."""
        places = {rule.name: place for place, rule in enumerate(rules)}
        return sum(1 << places[name] for name in set(self.rules))


#: Rejects on length and repetition only.
BASE = Policy("base", ("few_words", "repeated_words"))
#: The policy for training data: every rule counts.
STRICT = Policy("strict-1", tuple(rule.name for rule in RULES))

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_exclamations", "n_stutters",
)


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more, the first occurrence included.

    The window hashes are sorted with their places, so equal windows are neighbours; the
    covered words then follow from the gaps between the places that repeat.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    places = T.let(placed, lambda rows: F.transform(F.filter(rows, lambda x, i: _repeats(rows, x, i)), lambda x: x["i"]))
    covered = F.aggregate(
        F.sort_array(places),
        F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda done, i: F.struct((done["n"] + F.least(F.lit(REPEAT_WINDOW), i - done["last"])).alias("n"), i.alias("last")),
        lambda done: done["n"],
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered)


def _repeats(rows: Column, row: Column, place: Column) -> Column:
    """Whether a neighbour in the sorted rows has the same hash; outside the array there is none."""
    before, after = F.get(rows, place - 1)["h"], F.get(rows, place + 1)["h"]
    return row["h"].eqNullSafe(before) | row["h"].eqNullSafe(after)


def _measurements(text: Column, words: Column, lines: Column, hashes: Column) -> Column:
    found = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": T.let(T.window_hashes(hashes, REPEAT_WINDOW), _repeated_words),
        "n_exclamations": F.regexp_count(text, F.lit("!")),
        "n_stutters": F.size(F.filter(hashes, lambda h, i: h.eqNullSafe(F.get(hashes, i - 1)))),
    }
    return F.struct(*[found[name].cast("long").alias(name) for name in MEASURES])


def measure(text: Column) -> Column:
    """A struct of the measurements of a whole text, each a long; a null text measures as an empty one."""
    text = T.or_empty(text)
    return T.let(
        T.words(text),
        lambda words: T.let(
            F.transform(words, lambda word: F.xxhash64(word)),
            lambda hashes: T.let(T.lines(text), lambda lines: _measurements(text, words, lines, hashes)),
        ),
    )


def failed_rules(measured: Column, rules: Sequence[Rule] = RULES) -> Column:
    """A long whose bit i tells whether rule i fails."""
    bits = [F.when(rule.fails(measured), F.lit(1 << place)).otherwise(F.lit(0)) for place, rule in enumerate(rules)]
    return reduce(Column.bitwiseOR, bits, F.lit(0)).cast("long")


def ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """`docs` with the measurements of `text` and `failed_rules`.

    Columns of `docs` with the name of one of these are replaced.
    """
    entry = T.let(measure(F.col("text")), lambda m: F.struct(m.alias("m"), failed_rules(m, rules).alias("failed")))
    rows = docs.withColumn("__entry", entry)
    found = {name: F.col("__entry.m")[name] for name in MEASURES} | {"failed_rules": F.col("__entry.failed")}
    return rows.withColumns(found).drop("__entry")


def passes(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a ledger row passes the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask(rules))) == 0


def ablation(rows: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each policy keeps, and what it would keep with one of its rules left out.

    The ledger is first counted by its failure bits, so whatever its size only one row
    per combination of failures is examined. Columns: version, without_rule (null: the
    whole policy) and n_kept. An empty ledger gives zeros.
    """
    cases = [(policy, None) for policy in policies] + [(policy, name) for policy in policies for name in policy.rules]
    table = []
    for policy, name in cases:
        left = Policy(policy.version, tuple(rule for rule in policy.rules if rule != name))
        kept = F.coalesce(F.sum(F.when(passes(left, rules), F.col("count"))), F.lit(0))
        table.append(F.struct(F.lit(policy.version).alias("version"), F.lit(name).cast("string").alias("without_rule"), kept.alias("n_kept")))
    return rows.groupBy("failed_rules").count().agg(F.array(*table).alias("cases")).select(F.inline("cases"))


def keep_good(docs: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """The documents that pass the policy, with their own columns and nothing else."""
    failed = T.let(measure(F.col("text")), lambda measured: failed_rules(measured))
    return docs.where(failed.bitwiseAND(F.lit(policy.mask())) == 0)
