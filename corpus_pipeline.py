"""Pipeline that filters, deduplicates, sanitises and packs raw documents into training batches.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the
``documents`` and ``labels`` tables used to train its model. All stages but the last preserve the input columns.
Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import jobs
from tillroll.llm.packing import pack_texts
from tillroll.llm.sanitising import find_sensitive_terms, sanitise_text_column
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.runtime import resolve_output_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have a probability below 0.5 for every trained language."""
    return jobs.train_language_model(spark, sf_dir).keep_identified(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the trained toxicity lexicon scores 0.5 or higher. Null and empty texts are kept."""
    return jobs.train_toxicity_lexicon(spark, sf_dir).keep_clean(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest ID per cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that disclose it, then recompute ``n_chars``. Null texts stay null."""
    sanitised_df = sanitise_text_column(docs, find_sensitive_terms(docs))
    return sanitised_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each sequence a batch, slot and padded token IDs. Null or empty text encodes to just the EOS token."""
    return pack_texts(docs, jobs.load_training_encoder(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("pii", hide_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the padded batches, one row per sequence.

    Each stage's output is written to a Parquet directory named after the stage, which must not already exist,
    and read back as the next stage's input. The ``pii`` output holds the texts the batches were built from.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
