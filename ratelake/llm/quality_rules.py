"""Quality rules for documents: a table of thresholds, compiled into one Spark projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.spans import bind
from ratelake.llm.storage import read_documents

#: Words per window in which repetition is looked for.
REPEAT_WINDOW = 8
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are as with be at by this from have "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les des en un du une que est pour qui dans par plus sur "
    "el que y los del las por con para una su al se no"
).split()
#: Ratio, its least and its greatest value; None sets no bound.
RULES: tuple[tuple[str, float | None, float | None], ...] = (
    ("mean_word_length", 2.0, 14.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.04, None),
    ("capital_word_share", None, 0.5),
    ("repeated_line_share", None, 0.5),
)


def _repeated_words(hashes: Column, n_words: Column) -> Column:
    """Words covered by windows that are found at two places or more, the first included."""
    windows = F.when(
        n_words >= REPEAT_WINDOW,
        F.transform(F.sequence(F.lit(1), n_words - REPEAT_WINDOW + 1), lambda k: F.xxhash64(F.slice(hashes, k, REPEAT_WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(sorted_: Column) -> Column:
        twice = F.filter(
            sorted_,
            lambda w, k: F.coalesce(F.get(sorted_, k - 1)["h"] == w["h"], F.lit(False)) | F.coalesce(F.get(sorted_, k + 1)["h"] == w["h"], F.lit(False)),
        )
        starts = F.array_sort(F.transform(twice, lambda w: w["k"]))
        zero = F.struct(F.lit(0).alias("sum"), F.lit(0).alias("end"))
        return F.aggregate(
            starts,
            zero,
            lambda a, k: F.struct((a["sum"] + k + REPEAT_WINDOW - F.greatest(k, a["end"])).alias("sum"), (k + REPEAT_WINDOW).alias("end")),
            lambda a: a["sum"],
        )

    def placed(w: Column) -> Column:
        return F.array_sort(F.transform(w, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))

    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), bind(placed(w), covered)).otherwise(0))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of each text; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
            bind(F.transform(w, lambda x: F.xxhash64(x)), lambda h: _repeated_words(h, F.size(h))).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words"),
            F.size(F.filter(w, lambda x: (F.length(x) > 1) & (F.upper(x) == x) & (F.lower(x) != x))).alias("n_capital_words"),
        )

    return docs.select(
        "doc_id",
        bind(words, of_words).alias("w"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("lines"),
    ).select("doc_id", "w.*", "n_symbols", F.col("lines.n").alias("n_lines"), F.col("lines.again").alias("n_dup_lines"))


def apply_rules(measured: DataFrame, rules=RULES) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``failed_rules``, the names of the broken rules of the table."""
    words = F.greatest("n_words", F.lit(1))
    ratios = {
        "mean_word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "capital_word_share": F.col("n_capital_words") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    broken = []
    for name, least, most in rules:
        bad = F.lit(False)
        if least is not None:
            bad |= ratios[name] < least
        if most is not None:
            bad |= ratios[name] > most
        broken.append(F.when(bad, F.lit(name)))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = measured.withColumns({"base_failed": base, "failed_rules": F.array_compact(F.array(*broken))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def documents_judged(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether it passes the rules."""
    return apply_rules(measure(read_documents(spark, root))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )
