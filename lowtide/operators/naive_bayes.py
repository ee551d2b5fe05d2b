"""Leave-one-out Naive Bayes text classification: a document's own label never leaks into its prediction.

The model consists only of counts, so subtracting a document's contribution gives exactly the model
trained on all the others. A single pass therefore yields a held-out prediction for every labelled document.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count_if,
    explode_outer,
    lit,
    log,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    size,
    struct,
)

from lowtide.functions.columns import null_as_false
from lowtide.operators.joins import join_aggregate
from lowtide.workspace import materialize

# Appended to every document, so its counts equal the class sizes and provide the class prior.
_BIAS_TOKEN = ""

# Scores are summed as integer multiples of this unit, so summation order cannot change the outcome of a near tie.
_SCORE_UNIT = 1e-6


def predict_leave_one_out(
    documents: DataFrame,
    key_col: str,
    text_col: str,
    label_col: str,
    smoothing: float = 0.5,
) -> DataFrame:
    """Return a ``prediction`` per document key. A document is omitted only if no other document is labelled."""
    words = array_distinct(
        regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    terms = documents.withColumn("_words", array_append(words, _BIAS_TOKEN)).select(
        key_col,
        label_col,
        size("_words").alias("length"),
        explode_outer("_words").alias("word"),
    )
    word_counts = (
        terms.dropna(subset=label_col)
        .groupBy("word", col(label_col).alias("class"))
        .count()
    )
    is_unique = F.sum("count").over(Window.partitionBy("word")) == 1
    word_counts = materialize(
        word_counts.withColumn("is_unique", is_unique), "word-counts"
    )
    vocab_size = word_counts.select("word").distinct().count()
    class_lengths = word_counts.groupBy("class").agg(
        F.sum("count").alias("class_length")
    )

    is_own_class = null_as_false(col(label_col) == col("class"))
    loo_count = col("count") - is_own_class.cast("int")
    # A word unseen in a class contributes 0, so only observed (word, class) pairs need to be joined.
    evidence = (
        terms.join(word_counts, "word")
        .groupBy(key_col, label_col, "length", "class")
        .agg(
            F.sum((log1p(loo_count / smoothing) / _SCORE_UNIT).cast("bigint")).alias(
                "evidence"
            ),
            count_if(is_own_class & col("is_unique")).alias("words_only_here"),
        )
    )
    loo_vocab_size = vocab_size - F.sum("words_only_here").over(
        Window.partitionBy(key_col)
    )
    candidates = join_aggregate(evidence, class_lengths, ["class"]).withColumn(
        "known_words", loo_vocab_size
    )

    loo_class_length = col("class_length") - is_own_class.cast("int") * col("length")
    unseen_log_prob = log(
        smoothing / (loo_class_length + smoothing * col("known_words"))
    )
    score = col("evidence") * _SCORE_UNIT + col("length") * unseen_log_prob
    best_class = max_by("class", struct(score, "class"))
    return (
        candidates.where(col("evidence") > 0)
        .groupBy(key_col)
        .agg(best_class.alias("prediction"))
    )
