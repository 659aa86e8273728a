"""Rejects documents that break simple quality rules or say little beyond lines found all over their source.

Rules on a text alone: at least 50 words, and no more than half of them in three-word windows that the text
repeats. Across documents, normalised lines are hashed and the documents with each are counted by source. A line in
more than `line_limit` of them is common. Copies of one long text make all its lines common, though nothing is wrong
with the text; so a common line is boilerplate only if more than `line_limit` documents carry it whose other lines
differ. Where common lines are most of a document, it may be a page of a template or an edited copy. Pages of a
template carry the same common lines and add text of their own; copies lack the lines that were edited, and have
variants of them instead. Only the former count. Boilerplate is taken out, and a document left with too little is
rejected.

Everything here is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import checkpointed, read_table, small_if_counted

SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, also where lambda functions within `use` refer to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def repeated_window_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more."""

    def positions(windows: Column) -> Column:
        """Where windows start that have an equal, ascending: equal ones are neighbours once sorted."""
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def has_equal(s: Column) -> Callable[[Column, Column], Column]:
            return lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))

        return F.array_sort(F.transform(let(ordered, lambda s: F.filter(s, has_equal(s))), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            starts, first, lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a["n"]
        )

    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return F.when(F.size(w) < 4, 0).otherwise(
            let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(positions(h))))
        )

    return let(words, count)


def text_features(text: Column) -> dict[str, Column]:
    """Counts of a text's words, characters in words, symbols, repeated lines and words in repeated windows."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words_of(text)).cast("long"),
        "word_chars": F.char_length(F.translate(text, SPACE_CHARACTERS, "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(words_of(text)).cast("long"),
    }


def normalised(text: Column) -> Column:
    """The lines of a text in lower case, digits alike, white space as one blank."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), "123456789\t\x0b\x0c\r", "000000000    ")
    return F.transform(F.split(plain, "\n"), lambda x: F.trim(F.regexp_replace(x, "  +", " ")))


def hashed_lines(text: Column) -> Column:
    """The distinct normalised lines of a text as (hash, characters), without empty ones."""
    kept = F.filter(F.array_distinct(normalised(text)), lambda x: x != "")
    return F.transform(kept, lambda x: F.struct(F.xxhash64(x).alias("line"), F.char_length(x).alias("chars")))


def without_lines(text: Column, lines: Column) -> Column:
    """A text without the lines whose normalised form has its hash in the array `lines`."""
    hashes = F.transform(normalised(text), lambda x: F.xxhash64(x))
    return F.array_join(let(hashes, lambda h: F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(lines, F.get(h, i)))), "\n")


def edited_copies(texts: DataFrame, pages: DataFrame, line_limit: int) -> DataFrame:
    """Those of `pages` (_source, _digest, carried lines) whose other lines are variants of common text themselves: at
    least half of their three-word windows stand in more than `line_limit` of the pages."""
    hashes = F.transform(normalised(F.col("text")), lambda x: F.when(~F.array_contains("lines", F.xxhash64(x)), x))
    words = words_of(F.array_join(hashes, " "))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1)))
    windows = F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, 3))))
    joined = texts.join(small_if_counted(pages.select("_source", "_digest", "lines")), ["_source", "_digest"])
    rest = checkpointed(joined.select("_source", "_digest", words.alias("words")).select("_source", "_digest", F.explode(windows).alias("window")).distinct())
    common = small_if_counted(rest.groupBy("_source", "window").count().filter(F.col("count") > line_limit).select("_source", "window", F.lit(1).alias("hit")))
    shares = rest.join(common, ["_source", "window"], "left").groupBy("_source", "_digest").agg(F.count("hit").alias("hits"), F.count("*").alias("n"))
    return shares.filter(2 * F.col("hits") >= F.col("n")).select("_source", "_digest")


def boilerplate_of(texts: DataFrame, line_limit: int) -> DataFrame:
    """For each distinct (_source, _digest) of `texts` with boilerplate: its hashed lines, their characters and those of all lines."""
    read = checkpointed(texts.select("_source", "_digest", hashed_lines(F.col("text")).alias("lines")).withColumn("row", F.monotonically_increasing_id()))
    sums = F.aggregate(
        "lines",
        F.struct(F.lit(0).cast("long").alias("chars"), F.lit(0).cast("long").alias("mark")),
        lambda a, x: F.struct((a["chars"] + x["chars"]).alias("chars"), a["mark"].bitwiseXOR(x["line"]).alias("mark")),
    )
    lines = read.select("row", "_source", "_digest", sums.alias("all"), F.explode("lines").alias("l")).select("row", "_source", "_digest", "all", "l.*")
    common = small_if_counted(lines.groupBy("_source", "line").count().filter(F.col("count") > line_limit).select("_source", "line"))
    found = checkpointed(lines.join(common, ["_source", "line"]))  # few lines are common
    # One row for each distinct text: the common lines it carries, and marks that are equal for equal sets of lines.
    carried = found.groupBy("_source", "_digest", "row").agg(F.collect_list("line").alias("lines"), F.sum("chars").alias("chars"), F.bit_xor("line").alias("template"), F.first("all").alias("all"))
    carried = checkpointed(carried.drop("row").dropDuplicates(["_source", "_digest"]).withColumn("own", F.col("all.mark").bitwiseXOR(F.col("template"))))
    mostly_common = F.col("chars") > F.col("all.chars") / 2
    pages = carried.filter(mostly_common & (F.col("own") != 0))
    pages = checkpointed(pages.join(edited_copies(texts, pages, line_limit), ["_source", "_digest"], "left_anti"))
    templates = pages.groupBy("_source", "template").agg(F.count_distinct("own").alias("n")).filter(F.col("n") > line_limit)
    telling = carried.filter(~mostly_common).unionByName(pages.join(templates.drop("n"), ["_source", "template"], "left_semi").select(carried.columns))
    counts = telling.select("_source", "own", F.explode("lines").alias("line")).groupBy("_source", "line").agg(F.count_distinct("own").alias("n"))
    boilerplate = small_if_counted(counts.filter(F.col("n") > line_limit).select("_source", "line"))
    removed = found.join(boilerplate, ["_source", "line"], "left_semi").groupBy("row", "_source", "_digest")
    removed = removed.agg(F.collect_list("line").alias("_lines"), F.sum("chars").alias("_chars"), F.first("all.chars").alias("_all_chars"))
    return removed.drop("row").dropDuplicates(["_source", "_digest"])


def cleaned(docs: DataFrame, line_limit: int = 20, most_boilerplate: float = 0.7) -> DataFrame:
    """The rows of `docs` with boilerplate lines taken out of `text`, and a struct `_quality` that says what `judge` says."""
    keyed = docs.withColumns({"_source": F.coalesce("source", F.lit("")), "_digest": F.md5(F.coalesce("text", F.lit("")).cast("binary"))})
    both = keyed.join(small_if_counted(boilerplate_of(keyed, line_limit)), ["_source", "_digest"], "left")
    features = F.struct(*(c.alias(k) for k, c in text_features(F.col("text")).items()))
    depleted = F.coalesce(F.col("_chars") > most_boilerplate * F.col("_all_chars"), F.lit(False))

    def verdict(x: Column) -> Column:
        failed = (x["n_words"] < 50) | (100 * x["n_repeat_words"] > 50 * x["n_words"])
        more = {"n_boilerplate": F.coalesce("_chars", F.lit(0)), "base_failed": failed, "kept": ~failed & ~depleted}
        return F.struct(*(x[k].alias(k) for k in FEATURES), *(c.alias(k) for k, c in more.items()))

    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("_lines")))
    return both.select(*(text.alias(c) if c == "text" else F.col(c) for c in docs.columns), let(features, verdict).alias("_quality"))


def judge(docs: DataFrame, line_limit: int = 20, most_boilerplate: float = 0.7) -> DataFrame:
    """One row per document: doc_id, the counts of `text_features`, n_boilerplate (characters), base_failed, kept, and
    text, which lacks the boilerplate lines.

    Needs doc_id, text and source; a NULL source is a source of its own. More than the share `most_boilerplate` of a
    text's distinct lines as boilerplate rejects it. Counts are those of the whole text. NULL and empty texts have no
    words and fail. Repeated rows are judged each. Other columns are ignored, and no rows give no rows.
    """
    return cleaned(docs.select("doc_id", "text", "source"), line_limit, most_boilerplate).select("doc_id", "_quality.*", "text")


def good_texts(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `judge` keeps, each by its own text, without their boilerplate lines."""
    return cleaned(docs).where("_quality.kept").select(docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth training on, with the counts that decide it and the text to train on."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_boilerplate", "text"]
    return judge(read_table(spark, folder, "documents")).select(columns)
