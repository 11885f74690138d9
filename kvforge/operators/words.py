"""Word statistics over file rows: counts, document frequency, TF-IDF, index, n-grams, top-k.

Hot words are expected (one word may be a large share of all tokens). Every count here is
a ``groupBy().agg()``, which Spark splits into a partial aggregate before the shuffle and a
final one after it, so a hot word arrives at its reducer as one partial row per task, not
as all of its tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvforge.functions.text import code_points, file_lines, line_words
from kvforge.operators.tokens import words_of_files
from kvforge.session import broadcast_if_small, checkpoint_root, default_parallelism


# Dimension tables (such as folders) up to this many rows are broadcast after a count.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TOPICS = 10_000
# Digests of 32 bytes, so at most a few megabytes.
MAX_BROADCAST_DIGESTS = 100_000
# Bytes of text whose words a task counts by file, about.
TEXT_BYTES = 1 << 21


def count_words(words: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``(by..., word, n)``: tokens per word, optionally within each group of ``by``."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count(files: DataFrame, content: str = "content") -> DataFrame:
    """``(word, n)``: how often each word occurs over every line of every file."""
    return count_words(words_of_files(files, keep=(), content=content))


def word_count_by(files: DataFrame, by: str, content: str = "content") -> DataFrame:
    """``(by, word, n)`` over files whose ``by`` value is not NULL."""
    kept = files.where(F.col(by).isNotNull())
    return count_words(words_of_files(kept, keep=(by,), content=content), (by,))


def word_count_by_folder(files: DataFrame, folders: DataFrame) -> DataFrame:
    """``(folder, word, n)`` with ``folder`` the folder's path.

    Counts are made per folder id first and only the small result is joined to the folder
    table, which is broadcast after a size check (a shuffle on a handful of folder ids
    would put each folder in one task).
    """
    counts = count_words(words_of_files(files, keep=("folder_id",)), ("folder_id",))
    paths = broadcast_if_small(folders.select("folder_id", F.col("path").alias("folder")), MAX_BROADCAST_ROWS)
    return counts.join(paths, "folder_id").select("folder", "word", "n")


def drop_redeliveries(files: DataFrame, same: tuple[str, ...] = ("folder_id", "name"), content: str = "content") -> DataFrame:
    """``files`` with one row for each combination of the ``same`` columns and the text.

    Files are compared by digest first. Only those whose digest occurs again are shuffled with
    their text; the others stay where they are, as long as the repeated digests can be broadcast.
    Nulls equal each other.
    """
    checkpoint_root(files.sparkSession)
    digest = F.unhex(F.sha2(F.to_json(F.struct(*same, F.sha2(content, 256).alias("_text"))), 256))
    marked = files.withColumn("_digest", digest)
    repeated = marked.groupBy("_digest").count().where("count > 1").select("_digest").checkpoint()
    repeated = broadcast_if_small(repeated, MAX_BROADCAST_DIGESTS)
    once = marked.join(repeated, "_digest", "left_anti").drop("_digest")
    again = marked.join(repeated, "_digest", "left_semi").drop("_digest")
    return once.unionByName(again.dropDuplicates([*same, content]))


def distinct_words(files: DataFrame, id_col: str = "file_id") -> DataFrame:
    """``(file_id, word, tf_n)``: each word of each file once, with its token count there."""
    return count_words(words_of_files(files, keep=(id_col,)), (id_col,)).withColumnRenamed("n", "tf_n")


def document_frequency(files: DataFrame, id_col: str = "file_id") -> DataFrame:
    """``(word, df)``: the number of files holding the word at least once."""
    return distinct_words(files, id_col).groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def inverted_index(files: DataFrame, id_col: str = "file_id") -> DataFrame:
    """``(word, files)``: ascending, distinct ids of the files holding the word.

    One shuffle: each task first collects the distinct file ids of each word among its own
    rows (a partial ``collect_set``), so a hot word reaches its reducer as one small set
    per task rather than as its raw tokens, and the sets are merged there.
    """
    words = words_of_files(files, keep=(id_col,))
    return words.groupBy("word").agg(F.array_sort(F.collect_set(id_col)).alias("files"))


def tf_idf(files: DataFrame, id_col: str = "file_id") -> DataFrame:
    """``(file_id, word, tf, idf, weight)``.

    tf = tokens of the word in the file / tokens of the file; idf = ln(N / df) with N the
    number of files with at least one token. The files are tokenized once, into a saved count
    per file and word. Their texts are dealt out by file first, so that neither these counts nor
    the totals of files take a shuffle of all words. Document frequencies are saved too: a join
    of two saved tables has nothing but a sort after its shuffle, which lets adaptive execution
    split a hot word's rows over many tasks.
    """
    checkpoint_root(files.sparkSession)
    size = files.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    tasks = max(size // TEXT_BYTES + 1, default_parallelism(files.sparkSession))
    per_file = distinct_words(files.repartition(tasks, id_col), id_col)
    total = F.sum("tf_n").over(Window.partitionBy(id_col))
    with_tf = per_file.select(id_col, "word", (F.col("tf_n") / total).alias("tf")).checkpoint()
    df = with_tf.groupBy("word").agg(F.count(F.lit(1)).alias("df")).checkpoint()
    n_files = with_tf.select(id_col).distinct().count()
    idf = F.log(F.lit(float(n_files)) / F.col("df"))
    return (
        with_tf.join(df, "word")
        .select(id_col, "word", "tf", idf.alias("idf"))
        .withColumn("weight", F.col("tf") * F.col("idf"))
    )


def topic_keywords(files: DataFrame, topic: str = "topic") -> DataFrame:
    """``(topic, word, n, score)``: words that are more frequent in a topic than elsewhere.

    The score is the log-likelihood ratio of the word's share in the topic's files and in those of
    all other topics. Files without a topic take no part. Only counts are joined, one row per
    word and topic.
    """
    return keywords_of_counts(word_count_by(files, topic), topic)


def keywords_of_counts(counts: DataFrame, topic: str = "topic") -> DataFrame:
    """:func:`topic_keywords` from counts ``(topic, word, n)``."""
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint()
    sizes = counts.groupBy(topic).agg(F.sum("n").alias("c"))
    everything = counts.agg(F.sum("n").alias("all"))
    # In doubles, since products of large counts don't fit 64 bits.
    a, c = F.col("n").cast("double"), F.col("c").cast("double")
    b, d = F.col("_word") - a, F.col("_all") - c
    expected = lambda size: size * (a + b) / (c + d)
    other = F.when(b > 0, b * F.log(b / expected(d))).otherwise(0.0)
    return (
        counts.withColumn("_word", F.sum("n").over(Window.partitionBy("word")))
        .join(broadcast_if_small(sizes, MAX_BROADCAST_TOPICS), topic)
        .withColumn("_all", everything.scalar())
        .where(a * d > b * c)
        .select(topic, "word", "n", (2 * (a * F.log(a / expected(c)) + other)).alias("score"))
    )


def spelling_suggestions(counts: DataFrame) -> DataFrame:
    """``(word, n, suggestion, suggestion_n)`` for words with a more frequent neighbour.

    Neighbours differ by one inserted, deleted or replaced character; the most frequent one is
    suggested, the smaller word on a tie. Every word of ``counts (word, n)`` emits itself and
    what is left without each of its characters, as digests. Two words that are equal without
    the character at the same place are neighbours, and so are a word and one that becomes it.
    A digest's rows give their best ones, so no pairs are listed.
    """
    word, place = F.col("word"), F.col("_place")
    without = lambda p: F.concat(F.substring(word, F.lit(1), p - 1), F.substring(word, p + 1, F.length(word)))
    digest = lambda text: F.unhex(F.md5(text.cast("binary")))
    forms = F.transform(
        F.sequence(F.lit(0), F.length(word)),
        lambda p: F.struct(p.alias("_place"), F.when(p == 0, digest(word)).otherwise(digest(without(p))).alias("_form")),
    )
    rows = counts.where(word != "").select("word", "n", F.inline(forms))
    ranked = F.struct((-F.col("n")).alias("least"), word.alias("word"))
    form, same = Window.partitionBy("_form"), Window.partitionBy("_form", "_place")
    shorter = F.min(F.when(place == 0, ranked)).over(form)
    longer = F.min(F.when(place > 0, ranked)).over(form)
    best = F.when(place == 0, longer).otherwise(F.least(shorter, F.min(ranked).over(same)))
    return (
        rows.select("word", "n", best.alias("_best"))
        .where(-F.col("_best.least") > F.col("n"))
        .groupBy("word", "n")
        .agg(F.min("_best").alias("_best"))
        .select("word", "n", F.col("_best.word").alias("suggestion"), (-F.col("_best.least")).alias("suggestion_n"))
    )


def top_words(counts: DataFrame, k: int, by: str | None = None, rank: str = "rank") -> DataFrame:
    """The ``k`` most frequent words (ties by ascending word), with a 1-based ``rank``.

    Without ``by`` Spark plans a take-ordered (each task keeps its own top k). With ``by``
    the rank filter becomes a window group limit that also cuts each task's rows to k per
    group before the shuffle, so a big group never reaches one task whole.
    """
    order = [F.col("n").desc(), F.col("word").asc()]
    if by is None:
        top = counts.orderBy(*order).limit(k)
        return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(rank), "word", "n")
    ranked = counts.withColumn(rank, F.row_number().over(Window.partitionBy(by).orderBy(*order)).cast("bigint"))
    return ranked.where(F.col(rank) <= k).select(by, rank, "word", "n")


def _pairs(words: Column, gap: int) -> Column:
    """Pairs of words ``gap`` positions apart within one line, as array<struct<a, b>>."""
    n = F.size(words)
    first = F.slice(words, 1, F.greatest(n - gap, F.lit(0)))
    second = F.slice(words, gap + 1, F.greatest(n - gap, F.lit(0)))
    return F.arrays_zip(first.alias("a"), second.alias("b"))


def _line_word_arrays(files: DataFrame, content: str = "content") -> DataFrame:
    lines = files.select(F.explode(file_lines(F.col(content))).alias("line"))
    return lines.select(line_words(F.col("line")).alias("w"))


def bigram_count(files: DataFrame, content: str = "content") -> DataFrame:
    """``(first, second, n)``: ordered pairs of adjacent words within each line."""
    pairs = _line_word_arrays(files, content).select(F.explode(_pairs(F.col("w"), 1)).alias("p"))
    return (
        pairs.select(F.col("p.a").alias("first"), F.col("p.b").alias("second"))
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_cooccurrence(files: DataFrame, window: int = 2, content: str = "content") -> DataFrame:
    """``(w1, w2, n)``: unordered pairs of words at most ``window`` positions apart in a line.

    Pairs are built inside each line's word array (no self-join); ``w1`` is the smaller
    word in code-point order.
    """
    arrays = _line_word_arrays(files, content)
    near = F.flatten(F.array(*[_pairs(F.col("w"), gap) for gap in range(1, window + 1)]))
    pairs = arrays.select(F.explode(near).alias("p"))
    return (
        pairs.select(F.least("p.a", "p.b").alias("w1"), F.greatest("p.a", "p.b").alias("w2"))
        .groupBy("w1", "w2")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def line_stats(files: DataFrame, id_col: str = "file_id", content: str = "content") -> DataFrame:
    """Per file: lines, empty_lines, tokens, empty_tokens, words (distinct), max_tokens.

    Everything is computed inside the file's own row with array functions, so there is no
    shuffle. The line and word arrays are built once, in their own projection, and every
    count reads them. NULL text gives NULL counts.
    """
    arrays = files.select(F.col(id_col), file_lines(F.col(content)).alias("_lines")).select(
        id_col, "_lines", F.transform("_lines", line_words).alias("_wpl")
    )
    arrays = arrays.select(
        id_col,
        "_lines",
        F.transform("_wpl", F.size).alias("_sizes"),
        F.flatten("_wpl").alias("_words"),
    )
    present = F.col("_lines").isNotNull()
    stats = {
        "lines": F.size("_lines"),
        "empty_lines": F.size(F.filter("_lines", lambda s: s == "")),
        "tokens": F.size("_words"),
        "empty_tokens": F.size(F.filter("_words", lambda s: s == "")),
        "words": F.size(F.array_distinct("_words")),
        "max_tokens": F.coalesce(F.array_max("_sizes"), F.lit(0)),
    }
    return arrays.select(
        F.col(id_col),
        *[F.when(present, value.cast("bigint")).alias(name) for name, value in stats.items()],
    )


def word_length_histogram(counts: DataFrame) -> DataFrame:
    """``(length, tokens, words)`` from word counts: lengths in code points."""
    return counts.groupBy(code_points(F.col("word")).alias("length")).agg(
        F.sum("n").cast("bigint").alias("tokens"), F.count(F.lit(1)).alias("words")
    )


def sum_by_key(df: DataFrame, key: str, measure: Column) -> DataFrame:
    """``(key, n)``: a 64-bit sum of an integer measure per key."""
    return df.groupBy(F.col(key).alias("key")).agg(F.sum(measure.cast("bigint")).alias("n"))


def content_chars_by_folder(files: DataFrame, folders: DataFrame) -> DataFrame:
    """``(key, n)``: code points of file text per folder path, NULL text counting 0.

    The sum runs per folder id, so the join touches one row per folder.
    """
    sums = sum_by_key(files, "folder_id", F.coalesce(code_points(F.col("content")), F.lit(0)))
    paths = broadcast_if_small(folders.select("folder_id", "path"), MAX_BROADCAST_ROWS)
    return sums.withColumnRenamed("key", "folder_id").join(paths, "folder_id").select(
        F.col("path").alias("key"), "n"
    )
