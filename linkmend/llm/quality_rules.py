"""Line-first cleaning: judge every line, drop the failures, reject documents that lose too much.

A line fails if most of its words carry stray symbols or doubled punctuation, if it is a row of short
items between separators (menus, tables of links), or if it is a known kind of boilerplate. A document
is kept if enough of its characters stand in lines that pass. Before that, documents with fewer than 50
words, or with over half of their words in repeated three-word windows, fail outright.

Words are runs of anything but ASCII white space. A null text has no words and fails. Only built-in
column functions are used, each text is handled within its own row, and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = "\t\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
BOILERPLATE = (
    r"(?i)\b(all rights reserved|copyright|licen[cs]ed? under|released under the|cookies?|privacy policy|"
    r"terms of (use|service)|javascript|lorem ipsum|subscribe|sign (in|up)|log ?in)\b"
)
MARKED_WORD = r"(?:[#*$%&<>]{2,}|[!?]{2,})(?= |$)"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, " "), "")


def _plain(text: Column, and_lines: bool) -> Column:
    """Text with its white space as blanks; line ends stay unless ``and_lines``."""
    white = WHITE + "\n" * and_lines
    return F.translate(text, white, " " * len(white))


def line_fails(line: Column, marked_share: float = 0.3, least_bars: int = 3, short_line: int = 25) -> Column:
    """Whether one line, with blanks as its only white space, is markup noise, navigation or boilerplate."""
    words = F.size(_words(line))
    marked = F.regexp_count(line, F.lit(MARKED_WORD))
    bars = F.length(line) - F.length(F.translate(line, "|", ""))
    return (marked > marked_share * words) | ((bars >= least_bars) & (bars * 4 >= words)) | (
        (words <= short_line) & line.rlike(BOILERPLATE))


def quality(docs: DataFrame, least_kept: float = 0.5) -> DataFrame:
    """Counts and the verdict ``kept`` for every row of ``(doc_id, text)``, with the text that passed.

    ``cleaned`` holds the lines that passed, joined by line ends, with blanks for other white space.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", _words(_plain(F.col("text"), True)).alias("words"),
        F.filter(F.split(_plain(F.col("text"), False), "\n"), lambda x: F.trim(x) != "").alias("plain_lines"),
        F.filter(F.split("text", "\n"), lambda x: F.trim(_plain(x, True)) != "").alias("lines"))
    windows = F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    hashed = split.withColumn("windows", F.coalesce(windows, F.array().cast("array<bigint>")))
    placed = hashed.withColumn("places", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("w"), i.alias("i"))))))
    same = lambda x, i, d: F.coalesce(x["w"] == F.get("places", i + d)["w"], F.lit(False))
    repeated = placed.withColumn("repeats", F.sort_array(F.transform(
        F.filter("places", lambda x, i: same(x, i, 1) | same(x, i, -1)), lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("repeats", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("repeats", i + 1) - x, F.lit(3)))),
        F.lit(0), lambda total, x: total + x)
    counted = repeated.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", WHITE + "\n ", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array_join("plain_lines", "\n").alias("judged"),
        F.array_join(F.filter("plain_lines", lambda x: ~line_fails(x)), "\n").alias("cleaned"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    enough = F.length("cleaned") >= least_kept * F.length("judged")
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & enough).drop("judged")
