"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule.  A policy is a version, the rules it enforces and
how many failures it tolerates.  Applying a policy, or asking what each rule
alone would change, needs only bit operations on the ledger, never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# A document fails a rule when its condition holds.  A rule's place is its bit.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "stuttered_words": "10 * n_stutters > 3 * n_words",
}
BASE_RULES = ("few_words", "repeated_words")


@dataclass(frozen=True)
class Policy:
    """A named set of enforced rules; a document may fail up to ``tolerated`` of them."""

    version: str
    rules: tuple[str, ...]
    tolerated: int = 0

    @property
    def mask(self) -> int:
        return rule_mask(self.rules)


POLICIES = (Policy("base", BASE_RULES), Policy("standard", tuple(RULES)))
STANDARD = POLICIES[-1]


def rule_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _repeat_words(windows: Column) -> Column:
    """Words covered by 8-word windows that occur twice or more, from the windows' hashes in order."""
    order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.aggregate(
        F.array_sort(
            F.transform(
                F.filter(
                    F.arrays_zip(order.alias("at"), F.slice(order, 2, F.size(order)).alias("after"), F.concat(F.array(F.lit(None)), order).alias("before")),
                    lambda x: (x["at"]["h"] == x["after"]["h"]) | (x["at"]["h"] == x["before"]["h"]),
                ),
                lambda x: x["at"]["i"],
            )
        ),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )


def measure(docs: DataFrame, with_rows: bool = False) -> DataFrame:
    """The measurements of every document: counts of words, characters, symbols, lines and repeats.

    Words are runs of characters other than ASCII white space.  A null text has
    none.  Repeated rows and null ids are kept as they are.  ``with_rows`` adds
    the whole input row as the struct ``row``; else other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.translate(text, SPACE, "")
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, SPACE, " ")) != "")
    hashes = F.transform(
        F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice(F.col("words"), i, F.lit(WINDOW))),
    )
    own = ["doc_id", "row"] if with_rows else ["doc_id"]
    split = docs.select("*", F.struct("*").alias("row")).select(
        *own,
        words.alias("words"),
        lines.alias("lines"),
        F.length(bare).cast("long").alias("word_chars"),
        (F.length(bare) - F.length(F.translate(bare, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    hashed = split.select(
        *own,
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w, i: (i > 0) & (w == F.get("words", i - 1)))).cast("long").alias("n_stutters"),
        F.when(F.size("words") > WINDOW, hashes).alias("windows"),
    )
    repeats = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeat_words(F.col("windows"))).otherwise(0)
    measures = F.struct("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stutters", repeats.cast("long").alias("n_repeat_words"))
    # Spark moves no filter below a generator, so a filter on the measurements doesn't make it take them again.
    return hashed.select(*own, F.inline(F.array(measures)))


def rule_ledger(docs: DataFrame, with_rows: bool = False) -> DataFrame:
    """The measurements of every document and ``failed``, with one bit per failed rule."""
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(0) for k, condition in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs, with_rows).withColumn("failed", failed)


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes a policy."""
    return F.bit_count(F.col("failed").bitwiseAND(policy.mask)) <= policy.tolerated


def apply_policies(ledger: DataFrame, policies: tuple[Policy, ...] = POLICIES) -> DataFrame:
    """The ledger with one column ``kept_VERSION`` per policy."""
    return ledger.withColumns({f"kept_{p.version}": passes(p) for p in policies})


def ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Per enforced rule: how many documents fail it, and how many would be kept if it alone were lifted."""
    counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(F.col("failed").bitwiseAND(rule_mask((rule,))) != 0).alias("n_failed"),
            F.count_if(~passes(policy) & (F.bit_count(F.col("failed").bitwiseAND(policy.mask & ~rule_mask((rule,)))) <= policy.tolerated)).alias("n_regained"),
        )
        for rule in policy.rules
    ]
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
