"""A ledger of quality rules: every rule is evaluated once and stored as a failure bit.

The ledger keeps the measurements and one bitmask per document. Policies are versioned sets of
rules, applied to the stored bits, so trying another policy needs no text. All expressions are
Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_analytics.operators.rows import where_computed

WINDOW_WORDS = 8
SPACES = r"\x20\x09-\x0D"

#: Rule names in bit order, each with its condition over the measurements for a failure.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 30 * n_lines",
    "upper_case": "100 * n_upper > 40 * word_chars",
    "long_words": "word_chars > 20 * n_words",
}
BASE_RULES = ("few_words", "repeated_passages")
POLICIES: dict[str, tuple[str, ...]] = {"base": BASE_RULES, "strict": tuple(RULES)}


def mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def _repeat_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs more than once."""
    ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    with_next = F.transform(
        F.arrays_zip(ranked.alias("a"), F.slice(ranked, 2, F.size(windows)).alias("b")),
        lambda p: F.when(p["a"]["h"] == p["b"]["h"], F.array(p["a"]["i"], p["b"]["i"]))
        .otherwise(F.array().cast("array<int>")))
    starts = F.array_sort(F.array_distinct(F.flatten(with_next)))
    zero = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).alias("stop"))
    return F.aggregate(starts, zero, lambda acc, start: F.struct(
        (acc["words"] + WINDOW_WORDS - F.greatest(F.lit(0), acc["stop"] - start)).alias("words"),
        (start + WINDOW_WORDS).alias("stop")))["words"]


def rule_ledger(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Measure every document and store which rules it fails.

    Returns ``record`` (a struct of the ``keep`` columns, all by default), the measurements and
    ``failures``, a bitmask in the order of ``RULES``. Words stand between ASCII white space.
    Null and empty texts have no words and fail ``few_words``.
    """
    names = list(docs.columns if keep is None else keep)
    value = F.coalesce(docs[f"`{text}`"], F.lit(""))
    plain = docs.select(F.struct(*[docs[f"`{n}`"] for n in names]).alias("record"),
                        value.alias("_text"))
    split = plain.withColumn(
        "_words", F.array_remove(F.split("_text", f"[{SPACES}]"), "")).withColumn(
        "_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(f"[^{SPACES}]")))
    sized = split.select(
        "record", "_words",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count("_text", F.lit("[A-Z]")).cast("bigint").alias("n_upper"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint")
        .alias("n_dup_lines"))
    last = F.col("n_words").cast("int") - (WINDOW_WORDS - 1)
    windows = F.when(last > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
        lambda i: F.xxhash64(F.slice("_words", i, WINDOW_WORDS)))).otherwise(
        F.array().cast("array<bigint>"))
    hashed = sized.withColumn("_windows", windows).drop("_words")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    measured = hashed.withColumn(
        "n_repeat_words", F.when(repeats, _repeat_words(F.col("_windows")))
        .otherwise(F.lit(0)).cast("bigint")).drop("_windows")
    bits = [F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: str = "strict") -> Column:
    """Whether a ledger row fails no rule of a policy."""
    return F.col("failures").bitwiseAND(mask(POLICIES[policy])) == 0


def good_documents(docs: DataFrame, policy: str = "strict", text: str = "text") -> DataFrame:
    """The documents that pass a policy, with their own columns."""
    return where_computed(rule_ledger(docs, text), passes(policy)).select("record.*")


def rule_ablation(ledger: DataFrame, policy: str = "strict") -> DataFrame:
    """For each rule of a policy: ``failed`` documents, and ``only_this``, those that would be
    kept without the rule. Rows are first counted by bitmask, so few of them are shuffled."""
    chosen = mask(POLICIES[policy])
    counts = ledger.groupBy(F.col("failures").bitwiseAND(chosen).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask([rule])).alias(
        "bit")) for rule in POLICIES[policy]])).alias("r")
    total = F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0,
                                    F.col("count"))), F.lit(0))
    alone = F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0))
    return (counts.select("bits", "count", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(total.alias("failed"), alone.alias("only_this")))
