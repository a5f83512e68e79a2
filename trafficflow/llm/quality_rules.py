"""Quality rules whose cutoffs keep a promised limit on false rejections.

A rule rejects documents whose measure lies above a cutoff. Cutoffs come from
documents labelled good: for every rule and language, cutoffs are tried from the
loosest on, and each must pass an exact binomial test that the rule rejects no
more than its share of good documents. The first failure ends the series, so no
correction is due within it; across rules and languages the error level is
divided by their number. Where too few labels exist to prove a cutoff, the rule
rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficflow.llm.common import SPACE, set_apart, staged, table, words

#: Measures that rules put a limit on; each is a share from 0 up.
RULES = ("symbols", "duplicate_lines", "repeated_words", "shouting")
#: Cutoffs from the loosest to the strictest.
CUTOFFS = tuple(x / 50 for x in range(50, 0, -1))


def _once(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _with_neighbours(hashes: Column, step: int) -> Column:
    """Each hash joined with the one ``step`` places on."""
    return _once(hashes, lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))


def _repeated_words(hashes: Column, width: int) -> Column:
    """Number of words in windows, given by their hashes in order, that occur twice or more.

    Sorting the hashes with their positions brings equal windows together. Each
    window then covers the words up to the next such window, ``width`` at most.
    """
    def after(x: Column) -> Column:
        return F.slice(x, 2, F.size(x))

    def starts(pairs: Column) -> Column:
        same = F.zip_with(pairs, after(pairs), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
        return _once(same, lambda s: F.sort_array(F.filter(F.zip_with(
            pairs, F.zip_with(s, F.concat(F.array(F.lit(False)), s), lambda next_, before: next_ | before),
            lambda p, again: F.when(again, p["i"])), lambda i: i.isNotNull())))

    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    steps = _once(_once(pairs, starts), lambda at: F.zip_with(
        at, after(at), lambda a, b: F.least(F.lit(width), F.coalesce(b - a, F.lit(width)))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda n, x: n + x)


def measure(docs: DataFrame, width: int = 8) -> DataFrame:
    """Add a struct column ``_m`` with the counts of every row's whole ``text``.

    ``width``, the words in a window, is a power of two.
    Null and empty texts have zero everywhere.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE[1:]}"))
    # Hashes of 2, 4, then 8 words: each step joins neighbouring hashes of the last. The ends lack neighbours.
    hashes, step = F.transform("_words", lambda w: F.xxhash64(w)), 1
    while step < width:
        hashes = _with_neighbours(hashes, step)
        step *= 2
    hashes = F.slice(hashes, 1, F.greatest(F.lit(0), F.size("_words") - width + 1))
    joined = F.array_join("_words", "")
    out = docs.withColumn("_words", words(F.col("text"))).withColumn("_windows", hashes)
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(joined),
        "n_symbols": F.length(F.regexp_replace(joined, r"[^#*$%&|<>]+", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"), _repeated_words(F.col("_windows"), width)
        ).otherwise(0),
        "n_marks": F.length(F.regexp_replace(joined, r"[^!?]+", "")),
    }
    return out.withColumn("_m", F.struct(*[c.cast("long").alias(k) for k, c in counts.items()])).drop(
        "_words", "_windows")


def _shares(m: str = "_m") -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(f"{m}.{part}"), F.col(f"{m}.{whole}")), F.lit(0.0))

    return {"symbols": share("n_symbols", "n_words"), "duplicate_lines": share("n_dup_lines", "n_lines"),
            "repeated_words": share("n_repeat_words", "n_words"), "shouting": share("n_marks", "n_words")}


def base_failed() -> Column:
    """Whether a document is too short or repeats itself too much to be judged by rules at all."""
    return (F.col("_m.n_words") < 20) | (100 * F.col("_m.n_repeat_words") > 30 * F.col("_m.n_words"))


def _binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), k below n * p, summed from its exact terms."""
    state = F.struct((n * F.log(1 - p)).alias("log"), F.exp(n * F.log(1 - p)).alias("sum"))

    def add(s: Column, i: Column) -> Column:
        log = s["log"] + F.log((n - i + 1) / i * p / (1 - p))
        return F.struct(log.alias("log"), (s["sum"] + F.exp(log)).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1)))).otherwise(
        F.array().cast("array<bigint>"))
    return F.aggregate(steps, state, add, lambda s: s["sum"])


def risk_controlled_cutoffs(good: DataFrame, risk: float = 0.04, error: float = 0.1) -> DataFrame:
    """The strictest proven cutoff of every rule and language: ``stratum, cutoffs`` (a map).

    ``good`` holds measured documents labelled good (``lang``, ``_m``). With a
    probability of ``1 - error``, none of the cutoffs rejects more than its share
    of ``risk`` of the good documents of its language.
    """
    shares = _shares()
    # The first cutoff that a value exceeds, counted from the loosest: stricter ones reject it too.
    cutoffs = F.array(*[F.lit(c) for c in CUTOFFS])
    exceeded = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), _once(v, lambda x: F.size(F.filter(cutoffs, lambda c: x <= c))).alias("step"))
        for name, v in shares.items()
    ]))
    stratum = F.coalesce("lang", F.lit("")).alias("stratum")
    steps = staged(good.select(stratum, exceeded.alias("e")).groupBy("stratum", "e.rule", "e.step").agg(
        F.count("*").alias("n")), "steps")
    counts = steps.groupBy("stratum", "rule").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("step", "n")).alias("steps"))
    strata = steps.select("stratum").distinct().count()
    rejected = F.transform(F.sequence(F.lit(0), F.lit(len(CUTOFFS) - 1)), lambda i: F.aggregate(
        "steps", F.lit(0).cast("long"), lambda k, s: k + F.when(s["step"] <= i, s["n"]).otherwise(0)))
    level = F.lit(error / len(RULES) / max(1, strata))
    share = F.lit(risk / len(RULES))
    proven = F.transform(rejected, lambda k: F.when(k < F.col("n") * share, _binomial_tail(
        k, F.col("n"), share) <= level).otherwise(False))
    first_failure = F.coalesce(F.nullif(F.array_position(proven, F.lit(False)), F.lit(0)), F.lit(len(CUTOFFS) + 1))
    cutoff = F.get(cutoffs, (first_failure - 2).cast("int"))
    return (
        counts.select("stratum", "rule", cutoff.alias("cutoff")).where("cutoff IS NOT NULL")
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )


def apply_rules(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``_kept``: whether a measured document passes the base rules and its language's cutoffs."""
    over = F.lit(False)
    for name, value in _shares().items():
        over = over | F.coalesce(value > F.col("_cutoffs")[name], F.lit(False))
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs"))
    joined = measured.join(limits, F.coalesce("lang", F.lit("")) == F.col("_stratum"), "left")
    return joined.withColumn("_kept", ~base_failed() & ~over).drop("_stratum", "_cutoffs")


def labelled_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is labelled good at least once."""
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    return docs.join(good, F.col("doc_id") == F.col("_good"), "left_semi")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    Nulls in any column are allowed: a null text fails the base rules, a null
    language is a stratum of its own, unlabelled rows only get judged. Repeated
    rows are judged alike. Without labels only the base rules reject. Extra columns may
    have any names.
    """
    good = labelled_good(docs.select("doc_id", "lang", "text"), labels).select("lang", "text")
    cutoffs = staged(risk_controlled_cutoffs(measure(good)), "cutoffs")
    return apply_rules(measure(set_apart(docs, "lang", "text")), cutoffs).where("_kept").select("row.*")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, and whether base rules and risk-controlled rules keep it."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    measured = staged(measure(docs.select("doc_id", "lang", "text")).drop("text"), "measures")
    cutoffs = staged(risk_controlled_cutoffs(labelled_good(measured, labels)), "cutoffs")
    return apply_rules(measured, cutoffs).select(
        "doc_id", *[F.col(f"_m.{c}") for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed().alias("base_failed"), F.col("_kept").alias("kept"),
    )
