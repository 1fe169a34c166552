"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects documents whose score reaches a cutoff.  A cutoff is used only
when the labelled good documents of a stratum prove, by an exact binomial
test, that the rule rejects at most its equal part of ``max_false`` of that stratum's good
documents, so that all rules together keep to ``max_false``.  Cutoffs are tested from the mildest down and testing stops at the first
failure, so only strata and rules need a Bonferroni share of ``risk``; with
probability 1 - ``risk`` every certified cutoff keeps its promise at once.
Among the certified cutoffs of a rule the one that best separates the labelled
bad documents from the good ones is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.common import words, written

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
STEPS = 100
# Shares in whole hundredths, rounded down; none where there is nothing to divide by.
RULES = {
    name: f"coalesce({STEPS} * {part} div nullif({whole}, 0), 0L)" for name, part, whole in (
        ("symbol_share", "n_symbols", "word_chars"),
        ("upper_share", "n_upper", "word_chars"),
        ("dup_line_share", "n_dup_lines", "n_lines"))
}


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words inside five-word windows that occur again in the text.

    Windows are compared by 64-bit hash.  Only texts that have a repeated hash
    are sorted; there, the starts of repeated windows are put in order and
    each adds the words up to the next start, five at most.
    """
    window = F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW),
                         lambda i: F.xxhash64(*(F.get(F.col("_words"), i + k) for k in range(WINDOW))))
    docs = docs.withColumn("_hashes", F.when(F.size("_words") >= WINDOW, window))
    ordered = F.array_sort(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("_ordered", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), ordered))
    at = lambda k: F.get(F.col("_ordered"), k)["h"]
    starts = F.array_sort(F.transform(
        F.filter("_ordered", lambda s, k: F.coalesce(at(k - 1) == s["h"], F.lit(False))
                 | F.coalesce(at(k + 1) == s["h"], F.lit(False))), lambda s: s["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"])
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))) \
               .drop("_hashes", "_ordered")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts the rules work on to every row, from the whole text.

    n_words, word_chars (code points in words), n_symbols, n_upper, n_lines
    (lines that hold a word), n_dup_lines (those equal to an earlier one) and
    n_repeat_words.  A null or blank text has zeros everywhere.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("_words", words(F.col(text)))
    docs = docs.withColumn("_lines", F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != ""))
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_upper": F.regexp_count(body, F.lit(r"\p{Lu}")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_lines")
    return _repeated_words(docs).drop("_words")


def base_failed() -> Column:
    """Too few words, or over a fifth of them in repeated windows."""
    return F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")


def _log_gamma(x: str) -> str:
    """SQL for ln Gamma(x), x >= 1: Stirling's series eight places further up."""
    y = f"({x} + 8D)"
    shift = " * ".join(f"({x} + {i}D)" for i in range(8))
    return (f"(({y} - 0.5D) * ln({y}) - {y} + 0.9189385332046727D + 1 / (12 * {y})"
            f" - 1 / (360 * pow({y}, 3)) + 1 / (1260 * pow({y}, 5)) - ln({shift}))")


def binomial_tail(k: str, n: str, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate), from SQL expressions k and n.

    1 where k is at or above the mean, as no cutoff is certified there.  Terms
    are summed from k down by their ratios; those more than 12 sqrt(k) below k
    add less than 1e-30 of the first.
    """
    p = f"{rate!r}D"
    first = (f"exp({_log_gamma(f'({n} + 1D)')} - {_log_gamma(f'({k} + 1D)')} - {_log_gamma(f'({n} - {k} + 1D)')}"
             f" + {k} * ln({p}) + ({n} - {k}) * ln(1 - {p}))")
    terms = (f"aggregate(sequence(0L, least({k}, cast(12 * sqrt({k}) AS bigint) + 1)),"
             " named_struct('term', 1D, 'total', 0D),"
             f" (a, j) -> named_struct('term', a.term * ({k} - j) * (1 - {p}) / (({n} - {k} + j + 1) * {p}),"
             " 'total', a.total + a.term), a -> a.total)")
    return F.expr(f"CASE WHEN {k} < {n} * {p} THEN least(1D, {first} * {terms}) ELSE 1D END")


def certify(labelled: DataFrame, stratum: str, good: str, max_false: float = 0.01, risk: float = 0.05) -> DataFrame:
    """Cutoffs per stratum from measured rows with a 0/1 column ``good`` (null: not used).

    Returns (stratum, symbol_share, upper_share, dup_line_share): the
    hundredths from which a rule rejects, null where none is certified or none helps.
    A stratum with too few labelled documents certifies nothing.
    """
    scores = ", ".join(f"'{name}', {score}" for name, score in RULES.items())
    bins = (labelled.where(F.col(good).isNotNull() & ~base_failed())
            .select(F.col(stratum).alias("stratum"), F.col(good).alias("good"),
                    F.expr(f"stack({len(RULES)}, {scores}) AS (rule, step)"))
            .groupBy("stratum", "rule", "step")
            .agg(F.sum(F.expr("cast(good = 1 AS bigint)")).alias("good"),
                 F.sum(F.expr("cast(good = 0 AS bigint)")).alias("bad")))
    own = Window.partitionBy("stratum", "rule")
    down = own.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    counts = bins.select("stratum", "rule", "step", F.sum("good").over(own).alias("n"),
                         F.sum("good").over(down).alias("k"), F.sum("bad").over(down).alias("caught"))
    strata = F.dense_rank().over(Window.orderBy("stratum"))
    tests = F.max("nth").over(Window.partitionBy()) * len(RULES)
    passed = (counts.withColumn("nth", strata).withColumn("tests", tests).where("step > 0")
              .withColumn("p", binomial_tail("k", "n", max_false / len(RULES)))
              .withColumn("ok", F.min(F.expr(f"p <= {risk!r}D / tests")).over(down))
              .where("ok"))
    # Ten bad documents caught are worth one good one lost; ties go to the milder cutoff.
    best = passed.groupBy("stratum", "rule").agg(
        F.max(F.struct((F.col("caught") - 10 * F.col("k")).alias("gain"), "step")).alias("best"))
    return (best.where("best.gain > 0").groupBy("stratum").pivot("rule", list(RULES))
            .agg(F.max("best.step")))


def apply_rules(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Adds base_failed and kept; a document of a stratum without cutoffs fails by the base rules only."""
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), *(F.col(r).alias(f"_{r}") for r in RULES))
    rejected = " OR ".join(f"coalesce({score} >= _{name}, false)" for name, score in RULES.items())
    return (measured.join(limits, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", F.expr(f"NOT (base_failed OR {rejected})"))
            .drop("_stratum", *(f"_{r}" for r in RULES)))


def judge_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang",
                    text: str = "text", good: str = "quality", carry: list[str] | None = None,
                    max_false: float = 0.01, risk: float = 0.05) -> DataFrame:
    """Measures all documents once, certifies cutoffs on the labelled ones and judges every row.

    ``carry`` names the columns of ``docs`` to return beside the key, the counts
    and the verdicts.  Null strata form a stratum of their own.  Repeated keys
    are judged row by row; of repeated labels of a key the lowest counts.
    Without labels only the base rules reject.
    """
    carry = list(carry or [])
    inputs = [F.col(c).alias(f"in_{c}") for c in dict.fromkeys([*carry, key, stratum])]
    measured = measure(docs.select(*inputs, F.col(text).alias("_text")), "_text").drop("_text")
    measured = written(measured, "measured")
    marks = labels.groupBy(F.col(key).alias(f"in_{key}")).agg(F.min(good).alias("_good"))
    cutoffs = written(certify(measured.join(marks, f"in_{key}"), f"in_{stratum}", "_good", max_false, risk), "cutoffs")
    judged = apply_rules(measured, cutoffs, f"in_{stratum}")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(*(F.col(f"in_{c}").alias(c) for c in dict.fromkeys([key, *carry])), *counts,
                         "base_failed", "kept")
