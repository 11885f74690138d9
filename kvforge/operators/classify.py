"""Multinomial naive Bayes over the words of files, built from grouped counts and joins.

Model: for topic t, prior = share of training files; c(w, t) = tokens of w in its files;
C(t) = all its tokens; V = distinct training words. A file's score for t is
``ln prior(t) + sum over its words w in V of count(w) * ln((c(w, t) + 1) / (C(t) + |V|))``;
other words are ignored and ties go to the smaller topic name.

The score splits into ``ln prior(t) - N_V * ln(C(t) + |V|)`` (N_V = the file's tokens
whose word is in V) plus ``sum count(w) * ln(c(w, t) + 1)`` over the (word, topic) pairs
that occur in training. Only that sparse sum needs a join; the per-topic constants form one
array with an entry per topic, read by a scalar subquery, so each file scores every topic
with array expressions instead of a join against all topics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvforge.operators.tokens import words_of_files
from kvforge.session import checkpoint_root


@dataclass
class NaiveBayesModel:
    """Each word's counts by topic, and the per-topic constants (one row with an array)."""

    vocabulary: DataFrame  # word, counts: topic, c
    topics: DataFrame  # topics: topic, prior = ln prior, denom = ln(C(t) + |V|)


def train_naive_bayes(files: DataFrame, topic: str = "topic", id_col: str = "file_id") -> NaiveBayesModel:
    """Fit the model on file rows with a non-NULL topic, whose text is tokenized once."""
    checkpoint_root(files.sparkSession)
    labelled = files.where(F.col(topic).isNotNull())
    word_topic = (
        words_of_files(labelled, keep=(topic,))
        .groupBy("word", F.col(topic).alias("topic"))
        .agg(F.count(F.lit(1)).alias("c"))
        .checkpoint()
    )
    vocabulary = word_topic.groupBy("word").agg(F.collect_list(F.struct("topic", "c")).alias("counts")).checkpoint()
    totals = word_topic.groupBy("topic").agg(F.sum("c").alias("ct"))
    docs = labelled.groupBy(F.col(topic).alias("topic")).agg(F.count(F.lit(1)).alias("nd"))
    per_topic = docs.join(totals, "topic", "left").fillna(0, ["ct"])
    v_size, n_docs = vocabulary.count(), labelled.count()
    constant = F.struct(
        "topic",
        F.log(F.col("nd") / n_docs).alias("prior"),
        # Without any token in training there is no word to score, and priors alone decide.
        F.log(F.greatest(F.col("ct") + v_size, F.lit(1))).alias("denom"),
    )
    topics = per_topic.agg(F.sort_array(F.collect_list(constant)).alias("topics"))
    return NaiveBayesModel(vocabulary, topics)


def predict_naive_bayes(model: NaiveBayesModel, files: DataFrame, id_col: str = "file_id") -> DataFrame:
    """``(file_id, topic)`` for every file with at least one token.

    The vocabulary is saved with one row per word, so adaptive execution can split the files that
    have a frequent word over many tasks.
    """
    counts = words_of_files(files, keep=(id_col,)).groupBy(id_col, "word").agg(F.count(F.lit(1)).alias("cnt"))
    known = counts.join(model.vocabulary, "word", "left").select(id_col, "cnt", F.posexplode_outer("counts").alias("_at", "_of"))
    scored_files = (
        known.groupBy(id_col, "_of.topic")
        .agg(
            F.sum(F.col("cnt") * F.log1p(F.col("_of.c").cast("double"))).alias("s"),
            # A word counts once, however many topics have it.
            F.sum(F.when(F.col("_at") == 0, F.col("cnt")).otherwise(0)).alias("nv"),
        )
        .groupBy(id_col)
        .agg(
            F.sum("nv").alias("nv"),
            F.map_from_entries(F.collect_list(F.when(F.col("topic").isNotNull(), F.struct("topic", "s")))).alias("hits"),
        )
    )
    scored_files = scored_files.withColumn("_topics", model.topics.scalar())

    def score(c):
        hit = F.coalesce(F.element_at(F.col("hits"), c["topic"]), F.lit(0.0))
        total = c["prior"] - F.col("nv") * c["denom"] + hit
        return F.struct((-total).alias("neg"), c["topic"].alias("topic"))

    best = F.sort_array(F.transform("_topics", score)).getItem(0)["topic"]
    return scored_files.select(id_col, best.alias("topic"))


def held_out_accuracy(
    files: DataFrame,
    is_test,
    topic: str = "topic",
    id_col: str = "file_id",
) -> DataFrame:
    """``(test_files, correct, accuracy)``: train on labelled files where ``is_test`` is
    false, predict the labelled files where it is true and have at least one token."""
    labelled = files.where(F.col(topic).isNotNull())
    model = train_naive_bayes(labelled.where(~is_test), topic, id_col)
    test = labelled.where(is_test)
    predicted = predict_naive_bayes(model, test, id_col).withColumnRenamed("topic", "_predicted")
    scored = predicted.join(test.select(id_col, topic), id_col)
    return scored.agg(
        F.count(F.lit(1)).alias("test_files"),
        F.sum(F.when(F.col("_predicted") == F.col(topic), 1).otherwise(0)).cast("bigint").alias("correct"),
    ).select(
        "test_files",
        F.coalesce(F.col("correct"), F.lit(0)).cast("bigint").alias("correct"),
        (F.coalesce(F.col("correct"), F.lit(0)) / F.col("test_files")).alias("accuracy"),
    )
