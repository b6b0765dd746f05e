"""Quality rules on whole texts, and divergence from how a language usually looks.

Two histograms describe a document: how often its language's commonest words
occur, and how its characters spread over classes. Each is compared with the same
histogram over all documents of that language by Jensen-Shannon distance. Junk such
as tables, shouting, symbol noise or one word over and over is far from them.

Which words are the commonest is learnt from the documents too, so any language has them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.text import let, read_documents, words
from salesflow.session import stored

REPEAT_WINDOW = 8
# Character classes besides lower-case letters, white space and all other characters.
CHARACTER_CLASSES = {"symbol": r"[#*$%&|<>]", "upper case": r"\p{Lu}", "digit": r"\p{N}", "stop": r"[.,;:]"}

def repeated_words(tokens: Column) -> Column:
    """Words inside windows of eight words that occur at least twice in the text."""
    width = REPEAT_WINDOW

    def widened(windows: Column, by: int) -> Column:
        """Hashes of windows twice as long, each from two that start ``by`` words apart."""
        return let(windows, lambda h: F.zip_with(h, F.slice(h, F.lit(1 + by), F.size(h)), lambda x, y: F.xxhash64(x, y)))

    def places(ordered: Column) -> Column:
        # Ordered by hash, equal windows are neighbours.
        def same(x: Column, j: Column) -> Column:
            return F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
        twice = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, j: F.least(F.lit(width), F.coalesce(F.get(at, j + 1) - p, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(windows: Column) -> Column:
        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            let(let(by_hash, places), covered))

    windows = widened(widened(widened(tokens, 1), 2), 4)
    windows = let(windows, lambda h: F.slice(h, F.lit(1), F.greatest(F.lit(0), F.size(h) - (width - 1))))
    return let(windows, count).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def class_counts(text: Column, word_chars: Column) -> Column:
    """Characters of each class: ``CHARACTER_CLASSES``, white space, lower-case letters, others.

    ``word_chars`` is the number of characters that are not white space. The classes
    are counted in what is left of the text without lower-case letters and white space.
    """
    def count(rest: Column) -> Column:
        named = F.array(*[F.regexp_count(rest, F.lit(p)) for p in CHARACTER_CLASSES.values()])
        return let(named, lambda n: F.concat(n, F.array(
            F.length(text) - word_chars, word_chars - F.length(rest),
            F.length(rest) - F.aggregate(n, F.lit(0), lambda a, b: a + b))))
    return let(F.regexp_replace(text, r"[\p{Ll}\p{Lo}\x20\x09-\x0D]+", ""), count)


def word_counts(tokens: Column, common: Column) -> Column:
    """How often each word of the array ``common`` is among ``tokens``."""
    return F.transform(common, lambda w: F.size(tokens) - F.size(F.array_remove(tokens, w)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two arrays of shares."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))
    total = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), total / 2)))


def shares(counts: Column) -> Column:
    return let(F.aggregate(counts, F.lit(0.0), lambda a, b: a + b),
               lambda total: F.transform(counts, lambda n: n / F.greatest(total, F.lit(1.0))))


def _language(df: DataFrame, lang_col: str) -> Column:
    return F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("")).alias("language")


def common_words(df: DataFrame, text_col: str = "text", lang_col: str = "lang", n_common: int = 8) -> DataFrame:
    """``language, words``: for each language the ``n_common`` words that most of its texts contain.

    A text counts once for a word, so one that repeats a word over and over does not make it
    common. Of equally common words the first in order is taken. A null language is ``""``.
    """
    found = df.select(_language(df, lang_col), F.explode(F.array_distinct(words(F.col(f"`{text_col}`")))).alias("word"))
    counts = found.groupBy("language", "word").agg(F.count("*").alias("n"))
    # A bounded list from each range of words first, so that no task ranks a whole vocabulary.
    for part in (F.pmod(F.xxhash64("word"), F.lit(1024)), F.lit(0)):
        rank = F.row_number().over(Window.partitionBy("language", part).orderBy(F.desc("n"), "word"))
        counts = counts.withColumn("rank", rank).where(F.col("rank") <= n_common).drop("rank")
    return counts.groupBy("language").agg(F.sort_array(F.collect_list("word")).alias("words"))


def describe_texts(df: DataFrame, common: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Counts and histograms of every text, in one pass over the texts.

    ``common`` lists the common words of each language. The column of that name holds their
    counts and that of all other words; it is null for a language that is not listed.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = df.select(F.col(f"`{id_col}`").alias("id"), _language(df, lang_col), text.alias("text")).join(common, "language", "left")
    rows = rows.withColumnRenamed("words", "listed").withColumn("tokens", words(F.col("text")))
    rows = rows.withColumn("word_chars", F.length(F.array_join("tokens", "")))
    return rows.select(
        "id", "language", F.size("tokens").cast("long").alias("n_words"), F.col("word_chars").cast("long").alias("word_chars"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("tokens")).alias("n_repeat_words"),
        class_counts(F.col("text"), F.col("word_chars")).alias("classes"),
        let(let(F.filter("tokens", lambda w: F.array_contains("listed", w)), lambda ws: word_counts(ws, F.col("listed"))),
            lambda c: F.concat(c, F.array(F.size("tokens") - F.aggregate(c, F.lit(0), lambda a, b: a + b)))).alias("common"))


def language_references(described: DataFrame, n_common: int) -> DataFrame:
    """``language, class_share, common_share``: how a language looks over all its texts."""
    def total(column: str, n: int) -> Column:
        return shares(F.array(*[F.sum(F.get(column, F.lit(i))).cast("double") for i in range(n)]))
    common = let(total("common", n_common + 1), lambda s: F.filter(s, lambda x: x.isNotNull()))
    return described.groupBy("language").agg(total("classes", len(CHARACTER_CLASSES) + 3).alias("class_share"), common.alias("common_share"))


def judge_quality(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  n_common: int = 8, max_class_distance: float = 0.25,
                  max_word_distance: float = 0.225, min_words: int = 20, min_words_for_common: int = 60,
                  max_repeated_percent: int = 30) -> DataFrame:
    """One row per input row with its counts, distances and verdict.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of them in repeated windows. Other documents are kept
    if both distances are within their limits. The word histogram of a short text
    says little, so it is left out below ``min_words_for_common`` words. A null or empty
    text fails; rows with a null language are compared with each other. An empty table
    gives no rows.

    The texts are read twice: for the ``n_common`` commonest words of each language, and
    for a few numbers per document, from which the references are summed up and to which
    they are joined.
    """
    common = stored(common_words(df, text_col, lang_col, n_common), "common-words")
    described = stored(describe_texts(df, common, id_col, text_col, lang_col), "described-texts")
    references = stored(language_references(described, n_common), "language-references")
    enough = F.col("n_words") >= min_words_for_common
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    near = ((F.coalesce("class_distance", F.lit(0.0)) <= max_class_distance)
            & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance))
    return (described.join(references, "language", "left")
            .withColumn("class_distance", js_distance(shares(F.col("classes")), F.col("class_share")))
            .withColumn("word_distance", F.when(enough, js_distance(shares(F.col("common")), F.col("common_share"))))
            .withColumn("base_failed", failed)
            .select(F.col("id").alias(id_col), "n_words", "word_chars", F.col("classes")[0].cast("long").alias("n_symbols"),
                    "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", "base_failed",
                    (~F.col("base_failed") & near).alias("kept")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and verdict for every document."""
    return judge_quality(read_documents(spark, data_dir))
