"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, fits any model it needs on its input ``docs``, and is materialized
before the next stage starts. All but the last preserve the columns of ``docs``, including extra ones, and
return no rows for empty input. ``sf_dir`` contains ``documents.parquet`` and ``labels.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from nightmart.llm import jobs, language, secret_scan, simhash, toxicity
from nightmart.sources.extract import ExtractReader
from nightmart.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the ``lang`` column.

    If ``docs`` has no language labels, the model is trained on the documents in ``sf_dir``.
    """
    model = jobs.language_model(docs)
    if not model.languages:
        model = jobs.language_model(ExtractReader(spark, sf_dir).table("documents"))
    return language.filter_by_language_score(docs, model)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more. Rows with null or empty text are kept."""
    return toxicity.drop_toxic(
        docs, jobs.toxicity_model(docs, ExtractReader(spark, sf_dir).table("labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id (nulls last) in each group."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, except widely copied examples, and update ``n_chars`` on masked rows. Keeps all rows."""
    return secret_scan.mask_secrets(
        docs, jobs.source_provenance(), length_col="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2,048 tokens."""
    return jobs.sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents and return the sequence layout.

    Each stage's output is retained in the shared scratch directory, in a subdirectory named after the stage.
    """
    docs = ExtractReader(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
