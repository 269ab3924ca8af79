"""Quality rules: word and repetition counts of a text, and lines common across documents.

A line that many different documents of one host share is boilerplate. The
rules hash normalised lines, count the distinct documents of each host that have
a line, remove lines above the limit, and reject documents of which little is
left. All of it runs on built-in functions. The text is read once; what follows
works on a few numbers a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from littoral.llm.workspace import Workspace
from littoral.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# A line is boilerplate from so many distinct documents of a host on, however large the host is.
LINE_DOCUMENTS = 10

# A document is depleted when boilerplate lines held more than this share of its characters.
MAX_REMOVED_SHARE = 0.7

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SPACE = "[\\x20\\x09-\\x0D]"
_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _tail(values: Column) -> Column:
    return F.slice(values, F.lit(2), F.greatest(F.size(values) - 1, F.lit(0)))


def _run_hashes(words: Column) -> Column:
    """Hash of each three consecutive words: that of two overlapping pairs' hashes."""
    def joined(values: Column) -> Column:
        return F.zip_with(values, _tail(values), lambda a, b: F.xxhash64(a, b))
    return joined(joined(words))


def _repeated(runs: Column) -> Column:
    """Places of the runs that occur twice or more.

    Sorted by hash, equal runs are neighbours; each pair of equal neighbours gives both places.
    """
    placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    return F.transform(F.array(placed), lambda rows: F.flatten(F.filter(
        F.zip_with(rows, _tail(rows), lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"]))),
        lambda both: both.isNotNull())))[0]


def _covered(places: Column) -> Column:
    """Number of words in runs of three words that start at these places."""
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2)))))


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _line_key(line: Column) -> Column:
    """Hash of a normalised line; null without a letter or digit, as brackets and rules are no boilerplate."""
    return F.when(line.rlike("[\\p{L}\\p{N}]"), F.xxhash64(F.lower(F.trim(line))))


def text_measures(docs: DataFrame) -> DataFrame:
    """host, digest of the text, the counts of the rules, and the lines, from host and text."""
    text = F.coalesce("text", F.lit(""))
    parts = docs.select(
        "host", text.alias("text"),
        F.array_remove(F.split(text, f"{_SPACE}+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE[1:]}")).alias("lines"))
    runs = parts.select(
        "host", _digest(F.col("text")).alias("digest"), F.size("words").cast("bigint").alias("n_words"),
        F.translate("text", _SPACES, "").alias("solid"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("lines", lambda line: F.struct(
            _line_key(line).alias("line"), F.length(line).alias("chars"))).alias("lines"),
        F.when(F.size("words") > 2, F.slice(_run_hashes(F.col("words")), F.lit(1), F.size("words") - 2))
        .otherwise(F.array().cast("array<bigint>")).alias("runs"))
    return runs.select(
        "host", "digest", "n_words", F.length("solid").cast("bigint").alias("word_chars"),
        (F.length("solid") - F.length(F.translate("solid", _SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        "n_dup_lines",
        F.when(F.size(F.array_distinct("runs")) == F.size("runs"), 0)
        .otherwise(_covered(_repeated(F.col("runs")))).cast("bigint").alias("n_repeat_words"),
        "lines")


def removed_characters(measured: DataFrame) -> DataFrame:
    """host, digest, chars, removed and boilerplate of each distinct text that has lines.

    These are its characters, those of its boilerplate lines, and the keys of these lines.

    Equal texts of a host are one document, so copies do not make their own
    lines common. One document keeps each boilerplate line: of many near copies
    that share all lines, one stays whole.
    """
    contents = measured.select("host", "digest", "lines").dropDuplicates(["host", "digest"])
    lines = contents.select("host", "digest", F.explode("lines").alias("one")).select("host", "digest", "one.*")
    lines = lines.groupBy("host", "digest", "line").agg(F.sum("chars").alias("chars"))
    common = (lines.groupBy("host", "line").agg(F.count("*").alias("n"), F.min("digest").alias("keeper"))
              .filter(F.col("n") >= LINE_DOCUMENTS).select("host", "line", "keeper"))
    goes = F.col("digest") != F.col("keeper")
    return (lines.join(common, ["host", "line"], "left").groupBy("host", "digest")
            .agg(F.sum("chars").alias("chars"), F.sum(F.when(goes, F.col("chars")).otherwise(0)).alias("removed"),
                 F.collect_list(F.when(goes, F.col("line"))).alias("boilerplate")))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines whose keys are in ``removed``, an array or null."""
    rest = F.filter(F.split(text, "\n"), lambda line: F.coalesce(~F.array_contains(removed, _line_key(line)), F.lit(True)))
    return F.when(F.size(removed) > 0, F.array_join(rest, "\n")).otherwise(text)


def _judged(docs: DataFrame, columns: list[str], text_col: str, host_col: str) -> DataFrame:
    """``columns`` of each row as the struct ``row``, its text without boilerplate lines, counts and verdict.

    All counts follow from host and text, so copies share one row of counts.
    """
    work = Workspace(docs.sparkSession, "quality_rules")
    rows = docs.select(F.struct(*columns).alias("row"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"))
    measured = work.save(text_measures(rows))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    share = F.coalesce(F.col("removed") / F.col("chars"), F.lit(0.0))
    verdicts = work.save(
        measured.drop("lines").dropDuplicates(["host", "digest"])
        .join(removed_characters(measured), ["host", "digest"], "left")
        .select("host", "digest", *COUNTS, failed.alias("base_failed"), share.alias("removed_share"),
                (~failed & (share <= MAX_REMOVED_SHARE)).alias("kept"), "boilerplate"))
    return (rows.withColumn("digest", _digest(F.coalesce("text", F.lit(""))))
            .join(verdicts, ["host", "digest"], "left")
            .withColumn("text", without_lines(F.col("text"), F.col("boilerplate"))))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  host_col: str = "source") -> DataFrame:
    """Counts, verdict and cleaned text of each document, one row per input row.

    Returns ``id_col``, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, removed_share, kept and ``text_col`` without its
    boilerplate lines; the counts are those of the whole text. A null text counts as
    empty and fails; a null host is a host of its own. Other columns are not read.
    """
    return _judged(docs, [id_col], text_col, host_col).select(
        F.col("row")[id_col].alias(id_col), *COUNTS, "base_failed", "removed_share", "kept",
        F.col("text").alias(text_col))


def clean_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that pass the rules, with all their columns and without boilerplate lines."""
    others = [c for c in docs.columns if c != text_col]
    return _judged(docs, others, text_col, host_col).filter("kept").select(
        *[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def judge_quality_query(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, verdict and cleaned text of every document; its source is its host."""
    return judge_quality(read_table(spark, tables, "documents"))
