"""Text corpus jobs: word and adjacent-pair frequencies, cleaning, profiles.

Input is ``text_lines`` (``doc_id, line_no, line``), stored in no
particular order and sometimes twice.  Copies are equal in every column, so
one hash aggregate on the whole row removes them; word counting then
explodes words, counts them partially in every task and shuffles only
``(word, partial count)``.

Four word rules exist, each matching one original job:

* raw words split at space, tab, LF, CR and FF (``word_count_raw``);
* raw words split at Java's ``\\s`` (``pair_count_raw``);
* Unicode white space, then the ordered cleaner, empty results dropped
  (``word_count_cleaned`` and everything derived from it);
* one single-pass clean of the whole line, then Java's ``split("\\\\s+")``
  with its empty words (``word_count_inline``, ``pair_count_carry``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.text import (
    ascii_words,
    clean_ordered,
    clean_single_pass,
    cleaned_words,
    is_blank,
    single_pass_words,
    split_keep_empty,
    tokenizer_words,
    unicode_words,
)
from linetally.operators.lines import (
    DEFAULT_BLOCK_SIZE,
    block_of,
    distinct_lines,
    is_long,
    lag_in_order,
    pairs_across_lines,
    pairs_within,
    with_sequence,
)
from linetally.operators.records import keep_where
from linetally.operators.totals import with_group_total
from linetally.sources import storage
from linetally.sources.tables import TEXT_DOCS, TEXT_LINES, read_table

# DuckDB test SQL pieces.  Classes use \x{..} escapes, which RE2 reads.
_UNICODE_WORD_RE = (
    r"[^\x{9}-\x{D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)
_ORDERED_CLEAN_SQL = (
    "lower(translate(replace(replace(replace(replace(replace(replace(replace(replace("
    "{x}, '''s', ''), '--', ''), '-', ''), '''', ''), 'ly', ''), 'ed', ''), 'ing', ''), 'ness', ''), "
    "'()_;?!,:#*\"/.[]$', ''))"
)
_SINGLE_PASS_CLEAN_SQL = (
    "lower(replace(regexp_replace({x}, '''s|''|ly|ing|ness|ed|--|-|,|;|_|\\(|\\)|!|\\?|\\.|:', '', 'g'), '\"', ''))"
)
DISTINCT_TEXT_LINES_SQL = """
WITH lines AS (SELECT DISTINCT doc_id, line_no, line FROM text_lines)
"""
CLEANED_WORDS_SQL = DISTINCT_TEXT_LINES_SQL + f"""
, cleaned AS (
    SELECT doc_id, line_no, regexp_extract_all({_ORDERED_CLEAN_SQL.replace('{x}', 'line')}, '{_UNICODE_WORD_RE}') AS ws
    FROM lines
), words AS (
    SELECT doc_id, line_no, unnest(ws) AS word, generate_subscripts(ws, 1) AS pos FROM cleaned
)
"""
CLEANED_PAIRS_SQL = CLEANED_WORDS_SQL + """
, ordered AS (
    SELECT doc_id, word AS word1,
           lead(word) OVER (PARTITION BY doc_id ORDER BY line_no, pos) AS word2
    FROM words
), pairs AS (SELECT doc_id, word1, word2 FROM ordered WHERE word2 IS NOT NULL)
"""


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TEXT_LINES)


def text_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TEXT_DOCS)


def distinct_text_lines(lines: DataFrame, also=()) -> DataFrame:
    """One row per (doc_id, line_no), with the columns ``also`` that follow from these."""
    return distinct_lines(lines.select("doc_id", "line_no", "line", *also))


def word_rows(lines: DataFrame, words_of, keep=("doc_id",)) -> DataFrame:
    """One row per word occurrence of the distinct lines: ``(*keep, word)``."""
    also = [c for c in keep if c != "doc_id"]
    return distinct_text_lines(lines, also).select(*keep, F.explode(words_of(F.col("line"))).alias("word"))


def frequency_list(rows: DataFrame, keys=("word",)) -> DataFrame:
    """``(freq, *keys)`` most frequent first, ties by key ascending."""
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("freq"))
    return counted.select("freq", *keys).orderBy(F.desc("freq"), *keys)


# --- word frequencies -------------------------------------------------------

WORD_COUNT_RAW_SQL = DISTINCT_TEXT_LINES_SQL + r"""
SELECT COUNT(*) AS freq, word FROM (
    SELECT unnest(regexp_extract_all(line, '[^\x{20}\x{9}\x{A}\x{D}\x{C}]+')) AS word FROM lines
) GROUP BY word
"""


def word_count_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw whitespace-separated words, case and punctuation kept."""
    return frequency_list(word_rows(text_lines(spark, folder), tokenizer_words, keep=()))


WORD_COUNT_CLEANED_SQL = CLEANED_WORDS_SQL + """
SELECT COUNT(*) AS freq, word FROM words GROUP BY word
"""


def word_count_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, lower-cased words after the preprocessing rules."""
    return frequency_list(word_rows(text_lines(spark, folder), cleaned_words, keep=()))


_KEEP_EMPTY_SPLIT_SQL = (
    r"CASE WHEN regexp_full_match({x}, '[\x{20}\x{9}\x{A}\x{B}\x{C}\x{D}]+') THEN []::VARCHAR[] "
    r"ELSE string_split_regex(regexp_replace({x}, '[\x{20}\x{9}\x{A}\x{B}\x{C}\x{D}]+$', ''), "
    r"'[\x{20}\x{9}\x{A}\x{B}\x{C}\x{D}]+') END"
)
SINGLE_PASS_WORDS_SQL = DISTINCT_TEXT_LINES_SQL + f"""
, cleaned AS (SELECT doc_id, line_no, {_SINGLE_PASS_CLEAN_SQL.replace('{x}', 'line')} AS c FROM lines)
, split AS (SELECT doc_id, line_no, {_KEEP_EMPTY_SPLIT_SQL.replace('{x}', 'c')} AS ws FROM cleaned)
, words AS (SELECT doc_id, line_no, unnest(ws) AS word, generate_subscripts(ws, 1) AS pos FROM split)
"""
WORD_COUNT_INLINE_SQL = SINGLE_PASS_WORDS_SQL + """
SELECT COUNT(*) AS freq, word FROM words GROUP BY word
"""


def word_count_inline(spark: SparkSession, folder: str) -> DataFrame:
    """Single-pass cleaned words per line, the empty word counted."""
    return frequency_list(word_rows(text_lines(spark, folder), single_pass_words, keep=()))


WORD_COUNTS_TUPLE_TEXT_SQL = SINGLE_PASS_WORDS_SQL + """
, counts AS (SELECT word, COUNT(*) AS freq FROM words GROUP BY word)
SELECT ROW_NUMBER() OVER (ORDER BY freq DESC, word) AS seq, '(' || freq || ',' || word || ')' AS line FROM counts
"""


def word_counts_tuple_text(spark: SparkSession, folder: str) -> DataFrame:
    """Single-pass word counts as ``(count,word)`` lines with their position.

    ``seq`` comes from a global sort (range-partitioned) followed by
    ``zipWithIndex``-style numbering of the sorted partitions, so no single
    task ranks all words.
    """
    counts = word_rows(text_lines(spark, folder), single_pass_words, keep=()).groupBy("word").agg(
        F.count(F.lit(1)).alias("freq")
    )
    ranked = sequence_sorted(counts, [F.desc("freq"), F.asc("word")], "seq")
    return ranked.select(
        "seq",
        F.concat(F.lit("("), F.col("freq").cast("string"), F.lit(","), F.col("word"), F.lit(")")).alias("line"),
    )


def sequence_sorted(df: DataFrame, order, seq: str) -> DataFrame:
    """Sort ``df`` and number rows 1, 2, 3 in that order, without one task.

    The sort is range-partitioned.  ``monotonically_increasing_id`` then
    holds the partition index in its upper bits and the row's position in
    its partition in the lower 33 bits; each row's number is that position
    plus the sizes of all earlier partitions (a broadcast table with one row
    per partition).  The numbered rows are stored before the sizes are taken,
    since a second run of the same sort may draw other boundaries.
    """
    local_bits = 33
    ids = storage.stored(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "sorted")
    part = F.shiftrightunsigned(F.col("_id"), local_bits)
    local = F.col("_id").bitwiseAND(F.lit((1 << local_bits) - 1))
    numbered = ids.select("*", part.alias("_part"), local.alias("_local"))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(seq, (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_id", "_part", "_local", "_offset")
        .orderBy(seq)
    )


WORD_COUNT_PER_DOCUMENT_SQL = CLEANED_WORDS_SQL + """
SELECT doc_id, word, COUNT(*) AS freq FROM words GROUP BY doc_id, word
"""


def doc_word_counts(lines: DataFrame) -> DataFrame:
    """``(doc_id, word, freq)`` of cleaned words.

    Lines are dealt to tasks by document, a long one in blocks, so that a document's
    words are counted before they are shuffled.
    """
    dealt = lines.withColumn("_blk", block_of("line_no", DEFAULT_BLOCK_SIZE)).repartition("doc_id", "_blk")
    words = word_rows(dealt, cleaned_words, keep=("doc_id", "_blk"))
    return words.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("freq"))


def word_count_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned word frequencies within each document."""
    return doc_word_counts(text_lines(spark, folder))


WORD_DOCUMENT_FREQUENCY_SQL = CLEANED_WORDS_SQL + """
SELECT word, COUNT(DISTINCT doc_id) AS n_docs, COUNT(*) AS freq FROM words GROUP BY word
"""


def word_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Number of documents each cleaned word appears in, and its total count."""
    per_doc = doc_word_counts(text_lines(spark, folder))
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("freq").alias("freq"))


WORD_TFIDF_SQL = CLEANED_WORDS_SQL + """
, dw AS (SELECT doc_id, word, COUNT(*) AS freq FROM words GROUP BY doc_id, word)
, dl AS (SELECT doc_id, SUM(freq) AS n FROM dw GROUP BY doc_id)
, df AS (SELECT word, COUNT(*) AS n_docs FROM dw GROUP BY word)
, nd AS (SELECT COUNT(*) AS n_all FROM dl)
SELECT dw.doc_id, dw.word, dw.freq, dw.freq / dl.n AS tf, ln(nd.n_all / df.n_docs) AS idf,
       dw.freq / dl.n * ln(nd.n_all / df.n_docs) AS tfidf
FROM dw JOIN dl USING (doc_id) JOIN df USING (word) CROSS JOIN nd
"""


def word_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Term frequency times inverse document frequency per (doc_id, word).

    Everything is aggregates joined on keys: per-document word totals on
    ``doc_id``, document frequencies on ``word``, and the document count as
    a one-row side.  No group is collected, and the documents of a very
    common word are spread over several tasks.
    """
    # each join asks one key not to be null; asking it here lets all branches share one computation,
    # and so does counting documents by columns that the other branches need too
    per_doc = doc_word_counts(text_lines(spark, folder)).where("doc_id is not null and word is not null")
    doc_len = per_doc.groupBy("doc_id").agg(F.sum("freq").alias("_n"))
    n_all = doc_len.agg(F.count("_n").alias("_n_all"))
    tf = F.col("freq") / F.col("_n")
    idf = F.log(F.col("_n_all") / F.col("_n_docs"))
    return (
        with_group_total(per_doc, "word", "doc_id", (F.col("freq") > 0).cast("int"), "_n_docs")
        .join(doc_len, "doc_id")
        .crossJoin(F.broadcast(n_all))
        .select("doc_id", "word", "freq", tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tfidf"))
    )


WORD_COUNT_BY_LANGUAGE_SQL = CLEANED_WORDS_SQL + """
SELECT d.lang, w.word, COUNT(*) AS freq
FROM words w LEFT JOIN text_docs d USING (doc_id) GROUP BY d.lang, w.word
"""


def word_count_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned word frequencies per catalogue language.

    Words are first counted per document, which shrinks a document's rows
    to its vocabulary; only then is the catalogue joined on ``doc_id``, so
    the join never sees one row per word occurrence.
    """
    per_doc = doc_word_counts(text_lines(spark, folder))
    docs = text_docs(spark, folder).select("doc_id", "lang")
    return (
        per_doc.join(docs, "doc_id", "left")
        .groupBy("lang", "word")
        .agg(F.sum("freq").alias("freq"))
    )


def word_count_top_approx(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent cleaned words, ranked.

    Counts are exact (a partial-then-final hash aggregate that spills, so
    memory per task stays bounded), which meets any error bound; the top
    ``k`` comes from a per-partition top-k merged on the driver side of the
    plan (``TakeOrderedAndProject``), never a full sort.
    """
    counts = word_rows(text_lines(spark, folder), cleaned_words, keep=()).groupBy("word").agg(
        F.count(F.lit(1)).alias("est_freq")
    )
    return ranked_top(counts, [F.desc("est_freq"), F.asc("word")], k).select("rank", "word", "est_freq")


def ranked_top(df: DataFrame, order, k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with ``rank`` 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def distinct_words_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct cleaned words per document, and an estimate for the whole corpus.

    A document's distinct words are counted exactly.  The corpus row (null
    ``doc_id``) comes from one HyperLogLog++ sketch, merged across tasks.
    """
    counts = doc_word_counts(text_lines(spark, folder))
    documents = counts.groupBy("doc_id").agg(F.sum("freq").alias("n_words"), F.count("*").alias("est_distinct"))
    corpus = counts.agg(F.sum("freq").alias("n_words"), F.approx_count_distinct("word", rsd).alias("est_distinct"))
    return documents.union(corpus.where("n_words is not null").select(F.lit(None).cast("long"), "*"))


# --- pairs ------------------------------------------------------------------

PAIR_COUNT_RAW_SQL = DISTINCT_TEXT_LINES_SQL + r"""
, split AS (SELECT doc_id, line_no, regexp_extract_all(line, '[^\x{20}\x{9}\x{A}\x{B}\x{C}\x{D}]+') AS ws FROM lines)
, words AS (SELECT doc_id, line_no, unnest(ws) AS word, generate_subscripts(ws, 1) AS pos FROM split)
, pairs AS (
    SELECT word AS word1, lead(word) OVER (PARTITION BY doc_id, line_no ORDER BY pos) AS word2 FROM words
)
SELECT COUNT(*) AS freq, word1, word2 FROM pairs WHERE word2 IS NOT NULL GROUP BY word1, word2
"""


def pair_count_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacent raw word pairs within a line, uncleaned."""
    lines = distinct_text_lines(text_lines(spark, folder)).select(ascii_words(F.col("line")).alias("_w"))
    return frequency_list(pairs_within(lines, "_w"), ("word1", "word2"))


def cleaned_pairs(lines: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, whole: bool = False) -> DataFrame:
    """``(doc_id, word1, word2)`` per neighbour pair of cleaned words.

    Pairs run across line breaks and blank lines within a document, never
    across documents.  With ``whole`` each document's pairs come from one task.
    """
    lines = lines.select("doc_id", "line_no", "line")
    return pairs_across_lines(lines, ["doc_id"], cleaned_words(F.col("line")), block_size=block_size, whole=whole)


PAIR_COUNT_CLEANED_SQL = CLEANED_PAIRS_SQL + """
SELECT COUNT(*) AS freq, word1, word2 FROM pairs GROUP BY word1, word2
"""


def pair_count_cleaned(spark: SparkSession, folder: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Adjacent cleaned pairs over each whole document, most frequent first."""
    return frequency_list(cleaned_pairs(text_lines(spark, folder), block_size), ("word1", "word2"))


PAIR_COUNT_PER_DOCUMENT_SQL = CLEANED_PAIRS_SQL + """
SELECT doc_id, word1, word2, COUNT(*) AS freq FROM pairs GROUP BY doc_id, word1, word2
"""


def pair_count_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacent cleaned pair frequencies within each document.

    A document's pairs are counted in the task that orders its lines.  Only documents too
    long for one task are ordered in blocks, whose pairs are shuffled to be counted.
    """
    lines = text_lines(spark, folder).select("doc_id", "line_no", "line")
    long = is_long(lines, "doc_id")
    counts = [
        pairs.groupBy("doc_id", "word1", "word2").agg(F.count(F.lit(1)).alias("freq"))
        for pairs in (cleaned_pairs(lines.where(~long), whole=True), cleaned_pairs(lines.where(long)))
    ]
    return counts[0].unionByName(counts[1])


PAIR_COUNT_CARRY_SQL = SINGLE_PASS_WORDS_SQL + """
, nonempty AS (
    SELECT doc_id, line_no, ws, lag(ws[len(ws)]) OVER (PARTITION BY doc_id ORDER BY line_no) AS carried
    FROM split WHERE len(ws) > 0
), bridges AS (
    SELECT carried AS word1, ws[1] AS word2 FROM nonempty WHERE carried IS NOT NULL AND carried <> ''
), inner_pairs AS (
    SELECT word AS word1, lead(word) OVER (PARTITION BY doc_id, line_no ORDER BY pos) AS word2 FROM words
)
SELECT COUNT(*) AS freq, word1, word2 FROM (
    SELECT * FROM bridges UNION ALL SELECT * FROM inner_pairs WHERE word2 IS NOT NULL
) GROUP BY word1, word2
"""


def pair_count_carry(spark: SparkSession, folder: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Single-pass cleaned pairs, the last word of a line paired to the next line's first.

    The result does not depend on how lines are split across tasks or
    files: order comes from ``line_no`` only.
    """
    lines = text_lines(spark, folder).select("doc_id", "line_no", "line")
    pairs = pairs_across_lines(lines, ["doc_id"], single_pass_words(F.col("line")), carry_empty=False, block_size=block_size)
    return frequency_list(pairs, ("word1", "word2"))


def pair_count_carry_across_files(spark: SparkSession, folder: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The pair job with one carry running over the whole corpus.

    The original job shares one carried word across every file it reads,
    in whatever order its tasks run.  This version fixes that order to the
    corpus order (documents by ``doc_id``, lines by ``line_no``), so the
    carry also links the last word of one document to the first word of the
    next, and the result is repeatable.

    Pairs inside documents come from the block-wise carry; the links
    between documents come from one summary row per document (its first
    and last word), lagged in ``doc_id`` order with a distributed lag.
    """
    lines = text_lines(spark, folder).select("doc_id", "line_no", "line")
    inside = pairs_across_lines(lines, ["doc_id"], single_pass_words(F.col("line")), carry_empty=False, block_size=block_size)
    words = lines.select("doc_id", "line_no", single_pass_words(F.col("line")).alias("_w"))
    with_words = F.when(F.size("_w") > 0, F.col("line_no"))
    docs = (
        words.groupBy("doc_id")
        .agg(
            F.min_by(F.try_element_at("_w", F.lit(1)), with_words).alias("_first"),
            F.max_by(F.try_element_at("_w", F.lit(-1)), with_words).alias("_last"),
        )
        .where(F.col("_first").isNotNull())
    )
    links = (
        lag_in_order(docs, ["doc_id"], "_last", "_carried")
        .where(F.col("_carried").isNotNull() & (F.col("_carried") != ""))
        .select(F.col("_carried").alias("word1"), F.col("_first").alias("word2"))
    )
    return frequency_list(inside.select("word1", "word2").unionByName(links), ("word1", "word2"))


def pair_counts(lines: DataFrame) -> DataFrame:
    """``(word1, word2, freq)`` of cleaned pairs."""
    return cleaned_pairs(lines).groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("freq"))


NEXT_WORD_TOP_SQL = CLEANED_PAIRS_SQL + """
, counts AS (SELECT word1, word2, COUNT(*) AS freq FROM pairs GROUP BY word1, word2)
SELECT word1, arg_min(word2, (-freq, word2)) AS word2, max(freq) AS freq, SUM(freq) AS n_after
FROM counts GROUP BY word1
"""


def next_word_top(spark: SparkSession, folder: str) -> DataFrame:
    """For every word, its most frequent follower (ties to the smallest word).

    An aggregate (``min_by`` over ``(-freq, word2)``), so partial results
    merge across tasks and a very common first word stays cheap.
    """
    counts = pair_counts(text_lines(spark, folder))
    best = F.min_by(F.struct((-F.col("freq")).alias("nf"), F.col("word2").alias("w2")),
                    F.struct((-F.col("freq")).alias("nf"), F.col("word2").alias("w2")))
    return counts.groupBy("word1").agg(best.alias("_best"), F.sum("freq").alias("n_after")).select(
        "word1",
        F.col("_best.w2").alias("word2"),
        (-F.col("_best.nf")).alias("freq"),
        "n_after",
    )


BIGRAM_PROBABILITY_SQL = CLEANED_PAIRS_SQL + """
, counts AS (SELECT word1, word2, COUNT(*) AS freq FROM pairs GROUP BY word1, word2)
SELECT word1, word2, freq, SUM(freq) OVER (PARTITION BY word1) AS n_after,
       freq / SUM(freq) OVER (PARTITION BY word1) AS p
FROM counts
"""


def bigram_probability(spark: SparkSession, folder: str) -> DataFrame:
    """P(word2 | word1) = pair count over the count of pairs starting with word1.

    The per-word totals are an aggregate joined back, with the followers of a
    frequent word spread over several tasks; a window over ``word1`` would
    hold them all in one.
    """
    counts = pair_counts(text_lines(spark, folder))
    return with_group_total(counts, "word1", "word2", F.col("freq"), "n_after").select(
        "word1", "word2", "freq", "n_after", (F.col("freq") / F.col("n_after")).alias("p")
    )


def pair_count_top_approx(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent cleaned pairs, ranked; counts are exact."""
    counts = pair_counts(text_lines(spark, folder)).withColumnRenamed("freq", "est_freq")
    return ranked_top(counts, [F.desc("est_freq"), F.asc("word1"), F.asc("word2")], k).select(
        "rank", "word1", "word2", "est_freq"
    )


# --- line and word tables ---------------------------------------------------

CLEAN_CORPUS_SQL = DISTINCT_TEXT_LINES_SQL + f"""
, frag AS (
    SELECT doc_id, line_no,
           array_to_string(list_transform(regexp_extract_all(line, '{_UNICODE_WORD_RE}'),
                   lambda w: {_ORDERED_CLEAN_SQL.replace('{x}', 'w')} || ' '), '') AS t
    FROM lines
)
SELECT doc_id, string_agg(t, '' ORDER BY line_no) AS text FROM frag GROUP BY doc_id
"""


def cleaned_text(text: str) -> F.Column:
    """Each word of a text cleaned and followed by one space, empties kept."""
    return F.array_join(F.transform(unicode_words(F.col(text)), lambda w: F.concat(clean_ordered(w), F.lit(" "))), "")


def cleaned_fragments(lines: DataFrame) -> DataFrame:
    """``(doc_id, line_no, fragment)``: what each line adds to its document's cleaned text."""
    return distinct_text_lines(lines).select("doc_id", "line_no", cleaned_text("line").alias("fragment"))


CLEAN_CORPUS_FILES_SQL = DISTINCT_TEXT_LINES_SQL + f"""
SELECT doc_id, line_no,
       array_to_string(list_transform(regexp_extract_all(line, '{_UNICODE_WORD_RE}'),
               lambda w: {_ORDERED_CLEAN_SQL.replace('{x}', 'w')} || ' '), '') AS text
FROM lines
"""


def clean_corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned corpus line by line, for writing one file per document whatever its size."""
    return cleaned_fragments(text_lines(spark, folder)).withColumnRenamed("fragment", "text")


def _ordered_concat(order: str, text: str) -> F.Column:
    """Concatenate ``text`` of a group's rows in ``order``."""
    pieces = F.array_sort(F.collect_list(F.struct(order, text)))
    return F.array_join(F.transform(pieces, lambda p: p[text]), "")


def clean_corpus(spark: SparkSession, folder: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Each document flattened to one line of cleaned words, each followed by a space.

    The text is assembled in two levels: each block of line numbers is
    joined in order in its own task, then each document joins its ordered
    block strings.  The result is one string per document, so a document's
    text still ends in one row; writing the cleaned corpus as files does
    not need that (see :func:`linetally.sources.sinks.write_documents`).
    """
    frags = cleaned_fragments(text_lines(spark, folder)).withColumn("_blk", block_of("line_no", block_size))
    blocks = frags.groupBy("doc_id", "_blk").agg(_ordered_concat("line_no", "fragment").alias("_text"))
    return blocks.groupBy("doc_id").agg(_ordered_concat("_blk", "_text").alias("text"))


TOKENIZE_LINES_SQL = DISTINCT_TEXT_LINES_SQL + f"""
, split AS (SELECT doc_id, line_no, regexp_extract_all(line, '{_UNICODE_WORD_RE}') AS ws FROM lines)
SELECT doc_id, line_no, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS word FROM split
"""


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every word with its 0-based position, split at Unicode white space."""
    lines = distinct_text_lines(text_lines(spark, folder))
    return lines.select("doc_id", "line_no", F.posexplode(unicode_words(F.col("line"))).alias("pos", "word"))


TOKENIZE_KEEP_EMPTY_SQL = DISTINCT_TEXT_LINES_SQL + f"""
, split AS (SELECT doc_id, line_no, {_KEEP_EMPTY_SPLIT_SQL.replace('{x}', 'line')} AS ws FROM lines)
SELECT doc_id, line_no, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS word FROM split
"""


def tokenize_keep_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Words split at runs of ASCII white space, keeping Java's empty words."""
    lines = distinct_text_lines(text_lines(spark, folder))
    return lines.select("doc_id", "line_no", F.posexplode(split_keep_empty(F.col("line"))).alias("pos", "word"))


CLEAN_LINES_SINGLE_PASS_SQL = DISTINCT_TEXT_LINES_SQL + f"""
SELECT doc_id, line_no, {_SINGLE_PASS_CLEAN_SQL.replace('{x}', 'line')} AS cleaned FROM lines
"""


def clean_lines_single_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Each line after one left-to-right deletion pass, quotes removed, lower-cased."""
    lines = distinct_text_lines(text_lines(spark, folder))
    return lines.select("doc_id", "line_no", clean_single_pass(F.col("line")).alias("cleaned"))


def raw_word_counts(lines: DataFrame) -> DataFrame:
    """``(raw_word, freq)`` of words split at Unicode white space."""
    return word_rows(lines, unicode_words, keep=()).groupBy(F.col("word").alias("raw_word")).agg(
        F.count(F.lit(1)).alias("freq")
    )


CLEAN_WORDS_ORDERED_SQL = DISTINCT_TEXT_LINES_SQL + f"""
, raw AS (SELECT unnest(regexp_extract_all(line, '{_UNICODE_WORD_RE}')) AS raw_word FROM lines)
SELECT raw_word, {_ORDERED_CLEAN_SQL.replace('{x}', 'raw_word')} AS cleaned, COUNT(*) AS freq FROM raw GROUP BY raw_word
"""


def clean_words_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw word, its ordered-cleaner form and its frequency.

    Words are counted first and cleaned after, so the cleaner runs once per
    distinct word instead of once per occurrence.
    """
    counts = raw_word_counts(text_lines(spark, folder))
    return counts.select("raw_word", clean_ordered(F.col("raw_word")).alias("cleaned"), "freq")


CLEANER_DISAGREEMENTS_SQL = DISTINCT_TEXT_LINES_SQL + f"""
, raw AS (SELECT unnest(regexp_extract_all(line, '{_UNICODE_WORD_RE}')) AS raw_word FROM lines)
, counts AS (SELECT raw_word, COUNT(*) AS freq FROM raw GROUP BY raw_word)
, both_ AS (
    SELECT raw_word, {_ORDERED_CLEAN_SQL.replace('{x}', 'raw_word')} AS ordered,
           {_SINGLE_PASS_CLEAN_SQL.replace('{x}', 'raw_word')} AS single_pass, freq FROM counts
)
SELECT * FROM both_ WHERE ordered <> single_pass
"""


def cleaner_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Raw words the two cleaners turn into different words, with frequency.

    Both cleaners run once per distinct word, after counting.
    """
    counts = raw_word_counts(text_lines(spark, folder))
    both = counts.select(
        "raw_word",
        clean_ordered(F.col("raw_word")).alias("ordered"),
        clean_single_pass(F.col("raw_word")).alias("single_pass"),
        "freq",
    )
    return keep_where(both, F.col("ordered") != F.col("single_pass"))


# --- documents and catalogue --------------------------------------------------

CORPUS_STATS_PER_DOCUMENT_SQL = DISTINCT_TEXT_LINES_SQL + f"""
, per_doc AS (
    SELECT doc_id, COUNT(*) AS n_lines,
           COUNT(*) FILTER (WHERE len(regexp_extract_all(line, '{_UNICODE_WORD_RE}')) = 0) AS n_blank,
           SUM(len(regexp_extract_all(line, '{_UNICODE_WORD_RE}'))) AS n_words,
           SUM(length(line)) AS n_chars
    FROM lines GROUP BY doc_id
)
SELECT p.doc_id, d.file_name, d.lang, p.n_lines, p.n_blank,
       CAST(p.n_words AS BIGINT) AS n_words, CAST(p.n_chars AS BIGINT) AS n_chars
FROM per_doc p LEFT JOIN text_docs d USING (doc_id)
"""


def corpus_stats_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, blank lines, raw words and characters per document, with its catalogue entry.

    Counts are partial aggregates, so a very large document is summed in
    pieces; the catalogue joins the per-document result, not the lines.
    """
    lines = distinct_text_lines(text_lines(spark, folder))
    per_doc = lines.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(is_blank(F.col("line")), 1)).alias("n_blank"),
        F.sum(F.size(unicode_words(F.col("line")))).cast("long").alias("n_words"),
        F.sum(F.length("line")).cast("long").alias("n_chars"),
    )
    docs = text_docs(spark, folder).select("doc_id", "file_name", "lang")
    return per_doc.join(docs, "doc_id", "left").select(
        "doc_id", "file_name", "lang", "n_lines", "n_blank", "n_words", "n_chars"
    )


UNCATALOGUED_DOCUMENTS_SQL = """
WITH per_doc AS (SELECT doc_id, COUNT(DISTINCT line_no) AS n FROM text_lines GROUP BY doc_id)
SELECT coalesce(p.doc_id, d.doc_id) AS doc_id,
       CASE WHEN d.doc_id IS NULL THEN 'no_catalogue' ELSE 'no_lines' END AS problem,
       coalesce(p.n, 0) AS n_lines
FROM per_doc p FULL OUTER JOIN text_docs d ON p.doc_id = d.doc_id
WHERE p.doc_id IS NULL OR d.doc_id IS NULL
"""


def uncatalogued_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with lines but no catalogue row, and catalogue rows with no lines."""
    per_doc = (
        distinct_lines(text_lines(spark, folder).select("doc_id", "line_no"))
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    docs = text_docs(spark, folder).select("doc_id", F.lit(True).alias("_catalogued"))
    joined = per_doc.join(docs, "doc_id", "full")
    return joined.where(F.col("_n").isNull() | F.col("_catalogued").isNull()).select(
        "doc_id",
        F.when(F.col("_catalogued").isNull(), F.lit("no_catalogue")).otherwise(F.lit("no_lines")).alias("problem"),
        F.coalesce(F.col("_n"), F.lit(0).cast("long")).alias("n_lines"),
    )


CORPUS_LINES_DEDUPLICATED_SQL = """
SELECT doc_id, line_no, ROW_NUMBER() OVER (PARTITION BY doc_id ORDER BY line_no) AS seq, line
FROM (SELECT DISTINCT doc_id, line_no, line FROM text_lines)
"""


def corpus_lines_deduplicated(spark: SparkSession, folder: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Each file line once, with its gap-free position in the document."""
    lines = text_lines(spark, folder).select("doc_id", "line_no", "line")
    return with_sequence(lines, ["doc_id"], "line_no", "seq", block_size).select("doc_id", "line_no", "seq", "line")


DUPLICATE_DOCUMENTS_SQL = """
WITH docs AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY line_no) AS body, COUNT(*) AS n_lines
    FROM (SELECT DISTINCT doc_id, line_no, line FROM text_lines) GROUP BY doc_id
), grouped AS (
    SELECT doc_id, n_lines, MIN(doc_id) OVER (PARTITION BY body, n_lines) AS canonical_doc_id,
           COUNT(*) OVER (PARTITION BY body, n_lines) AS n_copies
    FROM docs
)
SELECT doc_id, canonical_doc_id, n_copies, n_lines FROM grouped WHERE n_copies > 1
"""


def duplicate_documents(spark: SparkSession, folder: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Documents that are exact copies of another, grouped under the smallest doc_id.

    A document's content is its list of lines in order; line numbers do not
    matter.  Each document gets a fingerprint from its line count, its
    character count and two independent 64-bit hash sums over
    ``(position, line)``; sums are order-free to compute, so a document is
    fingerprinted in pieces without ever being assembled.  Documents with
    equal fingerprints are then checked line by line against the smallest
    doc_id of their group (a join on ``(group, position)``, so no group is
    gathered in one task).  Members that differ would form a new group
    under their own smallest doc_id and be checked again; only the number
    of such members reaches the driver, so the result is exact.
    """
    lines = text_lines(spark, folder).select("doc_id", "line_no", "line")
    ranked = with_sequence(lines, ["doc_id"], "line_no", "_seq", block_size).select("doc_id", "_seq", "line")
    # Only candidate documents, their lines and the differing ones are stored
    # in the shared checkpoint folder, never the whole corpus.
    storage.work_root(spark)
    h1 = F.xxhash64(F.lit("a"), "_seq", "line").cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("b"), "_seq", "line").cast("decimal(20,0)")
    prints = ranked.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.length("line")).alias("_chars"),
        F.sum(h1).alias("_h1"),
        F.sum(h2).alias("_h2"),
    )
    key = ["n_lines", "_chars", "_h1", "_h2"]
    # Tentative groups: equal fingerprints, at least two documents.  Group
    # sizes are an aggregate joined back, so a document with very many
    # copies is counted in pieces.
    shared = prints.groupBy(*key).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > 1)
    members = prints.join(shared, key, "left_semi").select(
        "doc_id", "n_lines", F.xxhash64(*key).alias("_group")
    ).checkpoint(eager=True)
    candidates = lines.join(members, "doc_id", "left_semi")
    ranked = with_sequence(candidates, ["doc_id"], "line_no", "_seq", block_size).select("doc_id", "_seq", "line").checkpoint(eager=True)
    confirmed = None
    pending = members
    while True:
        heads = pending.groupBy("_group").agg(F.min("doc_id").alias("canonical_doc_id"))
        assigned = pending.join(heads, "_group")
        mine = ranked.join(assigned.select("doc_id", "canonical_doc_id"), "doc_id")
        theirs = ranked.join(heads.select(F.col("canonical_doc_id").alias("doc_id")), "doc_id", "left_semi").select(
            F.col("doc_id").alias("canonical_doc_id"), "_seq", F.col("line").alias("_canonical_line")
        )
        differs = (
            mine.join(theirs, ["canonical_doc_id", "_seq"], "left")
            .where(F.col("_canonical_line").isNull() | (F.col("line") != F.col("_canonical_line")))
            .select("doc_id")
            .distinct()
            .checkpoint(eager=True)
        )
        same = assigned.join(differs, "doc_id", "left_anti").select("doc_id", "canonical_doc_id", "n_lines")
        confirmed = same if confirmed is None else confirmed.unionByName(same)
        if differs.isEmpty():
            break
        pending = pending.join(differs, "doc_id", "left_semi").withColumn("_group", F.xxhash64("_group", F.lit(1)))
    sizes = confirmed.groupBy("canonical_doc_id").agg(F.count(F.lit(1)).alias("n_copies"))
    counted = confirmed.join(sizes.where(F.col("n_copies") > 1), "canonical_doc_id")
    return counted.select("doc_id", "canonical_doc_id", "n_copies", "n_lines")


# Column orders of the streamed counts (word first, count last).
WORD_COUNT_CLEANED_STREAM_SQL = CLEANED_WORDS_SQL + """
SELECT word, COUNT(*) AS freq FROM words GROUP BY word
"""
PAIR_COUNT_RAW_STREAM_SQL = PAIR_COUNT_RAW_SQL.replace(
    "SELECT COUNT(*) AS freq, word1, word2 FROM pairs", "SELECT word1, word2, COUNT(*) AS freq FROM pairs"
)
