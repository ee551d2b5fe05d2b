"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
but the last preserve the input columns. Each result is written to the shared checkpoint directory
before the next stage reads it, so losing an executor recomputes at most part of one stage.

Usage: ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from lowtide.llm.corpus import read_benchmark, read_documents
from lowtide.llm.decontamination import drop_contaminated
from lowtide.llm.jaccard_join import drop_near_duplicates
from lowtide.llm.language import identify_language, train_dictionaries
from lowtide.llm.mixing import materialize_mix, plan_mix
from lowtide.llm.pii import redact_personal_data
from lowtide.llm.queries import DEFAULT_MIX_CONFIG
from lowtide.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language ID on the labelled documents, drop rejected documents and set ``lang`` to the prediction.

    Texts with no letters are rejected. If no document has a language label, all texts are rejected.
    """
    packed_df = docs.select("text", struct("*").alias("row"))
    accepted_df = identify_language(packed_df, train_dictionaries(docs)).where(
        "NOT rejected"
    )
    return accepted_df.select(
        col("row").withField("lang", col("lang_pred")).alias("row")
    ).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any benchmark item."""
    return drop_contaminated(
        docs, read_benchmark(spark, sf_dir), shingle_words=5, threshold=0.8
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No documents are dropped."""
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the texts into the chunks of the training mix, to be read in ``slot``, ``position`` order."""
    return materialize_mix(docs, plan_mix(docs, **DEFAULT_MIX_CONFIG))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("pii", redact),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Build the training mix for a corpus directory and write it as Parquet files in training order."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, options.corpus).orderBy("slot", "position").write.parquet(options.output)


if __name__ == "__main__":
    main()
