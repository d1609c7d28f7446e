"""Text quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a built-in Spark expression over the words and lines of one whole text, so a scan
with these rules shuffles nothing and runs inside the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import scan

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5

#: Frequent function words by language.
STOP_WORDS = {
    "en": "the of and to in is that it for was on with as be by this are from",
    "fr": "de la le les des et en un une du que pour qui dans est pas sur par",
    "de": "der die und das den von zu mit ist nicht ein eine auf im dem für sich",
    "es": "el los las y se por con una no su es del al lo como más o",
}
#: Everything but letters of other scripts than Latin.
NOT_FOREIGN = r"[^\p{L}]|[\x{0}-\x{24F}]"

#: measure -> (least, most) a text may have; None leaves a side open. Ratios are per word or per line.
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "mean_word_chars": (2.5, 12.0),
    "symbol_ratio": (None, 0.1),
    "stop_word_ratio": (0.02, None),
    "duplicate_line_ratio": (None, 0.5),
}
#: Texts with fewer words than this are too short for a fair share of function words.
STOP_WORD_LEAST_WORDS = 50
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20


def with_text_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct column ``measures`` with the counts and ratios of each whole text.

    Counts: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line) and ``n_repeat_words`` (words inside a five-word window that
    occurs at least twice). Ratios: ``mean_word_chars``, ``symbol_ratio``, ``stop_word_ratio`` and
    ``duplicate_line_ratio``; a ratio of nothing is 0. A null text has no words.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    words, lines = F.col("__words"), F.col("__lines")
    hashes, windows, ordered = F.col("__hashes"), F.col("__windows"), F.col("__ordered")
    n_words = F.size(words).cast("long")
    n_lines = F.size(lines)
    window_count = F.size(hashes) - (WINDOW - 1)

    staged = (
        documents
        .withColumns({
            "__words": F.array_remove(F.split(value, WORD_BREAK), ""),
            "__lines": F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        })
        .withColumn("__hashes", F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn("__windows", F.when(window_count > 1, F.transform(
            F.sequence(F.lit(0), window_count - 1),
            lambda i: F.xxhash64(*[F.get(hashes, i + step) for step in range(WINDOW)]),
        )).otherwise(F.array().cast("array<bigint>")))
        # Only texts that repeat a window pay for sorting them.
        .withColumn("__ordered", F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("h"), i.alias("i")))),
        ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))
    )
    repeated = F.filter(ordered, lambda one, at: (
        F.coalesce(F.get(ordered, at - 1)["h"] == one["h"], F.lit(False))
        | F.coalesce(F.get(ordered, at + 1)["h"] == one["h"], F.lit(False))
    ))
    covered = F.array_distinct(F.flatten(F.transform(
        repeated, lambda one: F.sequence(one["i"], one["i"] + (WINDOW - 1))
    )))
    stop_words = " ".join(STOP_WORDS.values()).split()
    counts = staged.withColumn("__counts", F.struct(
        n_words.alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.size(F.regexp_extract_all(value, F.lit(SYMBOL), F.lit(0))).cast("long").alias("n_symbols"),
        (n_lines - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.when(F.size(ordered) > 0, F.size(covered)).otherwise(0).cast("long").alias("n_repeat_words"),
        F.size(F.filter(words, lambda word: F.lower(word).isin(stop_words))).alias("stop_words"),
        n_lines.alias("lines"),
    ))
    got = F.col("__counts")

    def ratio(part: str, whole: str) -> Column:
        return F.when(got[whole] > 0, got[part] / got[whole]).otherwise(0.0)

    # The one-element explode keeps later filters from computing the measures again for their own use.
    return counts.withColumn("measures", F.explode(F.array(F.struct(
        *[got[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        ratio("word_chars", "n_words").alias("mean_word_chars"),
        ratio("n_symbols", "n_words").alias("symbol_ratio"),
        ratio("stop_words", "n_words").alias("stop_word_ratio"),
        ratio("n_dup_lines", "lines").alias("duplicate_line_ratio"),
    )))).drop("__words", "__lines", "__hashes", "__windows", "__ordered", "__counts")


def passes_base(measures: Column) -> Column:
    """Whether a text is long enough and does not mostly repeat itself."""
    return (measures["n_words"] >= LEAST_WORDS) & (
        100 * measures["n_repeat_words"] <= MOST_REPEATED_PERCENT * measures["n_words"]
    )


def has_stop_words(text: Column, measures: Column, language: Column | None = None) -> Column:
    """Whether function words can be expected: not in short texts, nor in languages and scripts without a list here."""
    foreign = F.length(F.regexp_replace(F.coalesce(text, F.lit("")), NOT_FOREIGN, ""))
    expected = (measures["n_words"] >= STOP_WORD_LEAST_WORDS) & (2 * foreign < measures["word_chars"])
    return expected if language is None else expected & F.coalesce(F.lower(F.left(language, F.lit(2))).isin(*STOP_WORDS), F.lit(True))


def passes_thresholds(measures: Column, thresholds: dict[str, tuple[float | None, float | None]], stop_words_expected: Column) -> Column:
    """The threshold table as one condition over the measures."""
    checks = []
    for name, (least, most) in thresholds.items():
        check = F.lit(True)
        if least is not None:
            check = check & (measures[name] >= least)
        if most is not None:
            check = check & (measures[name] <= most)
        if name == "stop_word_ratio":
            check = check | ~stop_words_expected
        checks.append(check)
    return reduce(and_, checks, F.lit(True))


def judge_quality(documents: DataFrame, text: str = "text",
                  thresholds: dict[str, tuple[float | None, float | None]] | None = None, language: str | None = None) -> DataFrame:
    """Add ``measures``, ``base_failed`` and ``kept`` to every document; no row is dropped.

    Repeated rows are judged alike, an empty or null text fails the base rule, and an empty table gives
    an empty table. Existing columns named like the added ones are replaced. ``language`` names a column with language codes
    like ``en``; without it, or where it is null, a text in Latin script is taken for one of the languages with stop words.
    """
    measures = F.col("measures")
    failed = ~passes_base(measures)
    kept = ~failed & passes_thresholds(
        measures, THRESHOLDS if thresholds is None else thresholds, has_stop_words(F.col(text), measures, language and F.col(language)))
    return with_text_measures(documents, text).withColumns({"base_failed": failed, "kept": kept})


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, to decide what enters a training corpus."""
    documents = scan(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judge_quality(documents, language="lang").select(
        "doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
        "measures.n_repeat_words", "base_failed", "kept",
    )
