"""Looking things up in the corpus: where words and phrases stand, and which words look misspelt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.text import cleaned_words
from linetally.operators.lines import ordering_tasks
from linetally.plans.corpus import CLEANED_WORDS_SQL, distinct_text_lines, text_lines, word_rows
from linetally.sources import storage

#: Text whose words one task sorts for the index.  A row per word takes over twenty times as much memory.
INDEX_TASK_BYTES = 4 << 20

WORD_INDEX_SQL = CLEANED_WORDS_SQL + """
SELECT word, doc_id, line_no, list(pos ORDER BY pos) AS positions FROM words GROUP BY word, doc_id, line_no
"""


def word_positions(lines: DataFrame) -> DataFrame:
    """``(word, doc_id, line_no, positions)``: each cleaned word's places among the words of its line, from 1.

    Rows come in ranges of ``(word, doc_id, line_no)`` and in this order.  One sort serves
    both the order and the lists of places, and more text makes more ranges, not larger ones.
    """
    key = ["word", "doc_id", "line_no"]
    tasks = ordering_tasks(lines.select("line"), INDEX_TASK_BYTES)
    dealt = distinct_text_lines(lines.repartition(tasks, "doc_id", "line_no"))
    words = dealt.select("doc_id", "line_no", F.posexplode(cleaned_words("line")).alias("_i", "word"))
    ranges = words.select(*key, (F.col("_i") + 1).alias("_pos")).repartitionByRange(tasks, *key)
    places = Window.partitionBy(*key).orderBy("_pos")
    all_places = places.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    listed = ranges.select(*key, F.collect_list("_pos").over(all_places).alias("positions"), F.row_number().over(places).alias("_nth"))
    return listed.where(F.col("_nth") == 1).drop("_nth")


def write_word_index(lines: DataFrame, path: str) -> None:
    """Write the index of ``lines`` as a new Parquet table, sorted by word across its files.

    Every file covers a range of words, and its row groups do so too.  Parquet keeps
    their smallest and largest word, so a reader that asks for one word skips the others.
    A word that fills several files is split by document.
    """
    word_positions(lines).sortWithinPartitions("word", "doc_id", "line_no").write.parquet(path)


def find_word(spark: SparkSession, index: str, word: str) -> DataFrame:
    """Lines that hold the cleaned word, with its places, from the index stored at ``index``."""
    return spark.read.parquet(index).where(F.col("word") == word).drop("word")


def find_phrase(spark: SparkSession, index: str, words: list[str]) -> DataFrame:
    """``(doc_id, line_no, position)`` where the cleaned ``words`` follow one another within a line.

    Only the index rows of these words are read.  Each place is counted back to where
    the phrase would start; it stands where all its words agree.
    """
    if not words:
        raise ValueError("a phrase has at least one word")
    offsets = F.create_map(*[F.lit(x) for w in dict.fromkeys(words) for x in (w, [i for i, v in enumerate(words) if v == w])])
    rows = spark.read.parquet(index).where(F.col("word").isin(words))
    places = rows.select("doc_id", "line_no", F.explode("positions").alias("place"), offsets[F.col("word")].alias("offsets"))
    starts = places.select("doc_id", "line_no", F.explode(F.transform("offsets", lambda o: F.col("place") - o)).alias("position"))
    return starts.groupBy("doc_id", "line_no", "position").count().where(F.col("count") == len(words)).drop("count")


def word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where every cleaned word stands, written as a table that finds one word without reading the rest."""
    path = storage.fresh_folder(spark, "word_index")
    write_word_index(text_lines(spark, folder), path)
    return spark.read.parquet(path)


# --- misspellings ----------------------------------------------------------------

#: Shortest word that is judged or suggested.
SHORTEST = 3


def _without_one(words: DataFrame, word: str, place: str) -> DataFrame:
    """``words`` once unchanged (``place`` 0) and once without each of its characters, as the hash ``rest``."""
    cut = F.transform(F.sequence(F.lit(0), F.length(word)), lambda i: F.struct(i.alias(place), F.xxhash64(_cut(F.col(word), i)).alias("rest")))
    return words.select("*", F.inline(cut))


def _cut(word: F.Column, place: F.Column) -> F.Column:
    """``word`` without its character at ``place``; whole if ``place`` is 0."""
    return F.when(place == 0, word).otherwise(F.concat(F.substr(word, F.lit(1), place - 1), F.substr(word, place + 1)))


def misspellings(counts: DataFrame, ratio: int = 100) -> DataFrame:
    """Words of ``counts`` (``word, freq``) one typing error away from one ``ratio`` times as frequent.

    A typing error inserts, deletes or replaces one character or exchanges two
    neighbours.  Two such words become equal once at most one character is taken out of
    each, so words meet in a join on what is left.  At most a few words per character of
    the alphabet and place share one rest; the words are never compared pair by pair.  Only
    words frequent enough to be suggested enter one side, and only words about as long
    as one of them enter the other.
    """
    counts = counts.where(F.length("word") >= SHORTEST)
    frequent = counts.where(F.col("freq") >= ratio).select(F.col("word").alias("suggestion"), F.col("freq").alias("suggestion_freq"))
    lengths = frequent.select(F.explode(F.sequence(F.length("suggestion") - 1, F.length("suggestion") + 1)).alias("size")).distinct()
    rare = counts.join(lengths, F.length("word") == F.col("size"), "left_semi")
    pairs = _without_one(rare, "word", "i").join(_without_one(frequent, "suggestion", "j"), "rest")
    i, j = F.col("i"), F.col("j")
    exchanged = (i > 0) & (j > 0) & (F.abs(i - j) == 1) & (F.substr("word", i, F.lit(1)) == F.substr("suggestion", j, F.lit(1)))
    one_error = ((i == 0) != (j == 0)) | ((i > 0) & (i == j)) | exchanged
    found = pairs.where(
        (F.col("suggestion_freq") >= F.col("freq") * ratio)
        & (F.col("word") != F.col("suggestion"))
        & one_error
        & (_cut(F.col("word"), i) == _cut(F.col("suggestion"), j))
    )
    best = F.min(F.struct((-F.col("suggestion_freq")).alias("less"), "suggestion")).alias("best")
    return found.groupBy("word", "freq").agg(best).select("word", "freq", "best.suggestion", (-F.col("best.less")).alias("suggestion_freq"))


def likely_misspellings(spark: SparkSession, folder: str) -> DataFrame:
    """Rare cleaned words one typing error away from a word at least 100 times as frequent, with that word."""
    counts = word_rows(text_lines(spark, folder), cleaned_words, keep=()).groupBy("word").agg(F.count("*").alias("freq"))
    return misspellings(storage.stored(counts, "word-counts"))
