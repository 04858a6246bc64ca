import pytest
from pyspark.sql.functions import desc

import corpus_pipeline
from nightmart.sources.scratch import materialize
from tests.llm.corpora import with_conflicting_columns


@pytest.fixture(scope="module")
def planted(spark, small_extract):
    """Return the small corpus plus synthetic null, letterless, toxic and near-duplicate texts and a repeated secret."""
    docs_df = spark.read.parquet(str(small_extract / "documents.parquet"))
    labels_df = spark.read.parquet(str(small_extract / "labels.parquet"))
    clean_df = docs_df.join(
        labels_df.filter("toxic = 0 AND quality = 1"), "doc_id"
    ).filter("lang = 'en'")
    words = clean_df.orderBy(desc("n_chars"), "doc_id").first().text.split()
    secret_text = " ".join(words[::-2]) + " password=k3Vq9zR7w2Lp"
    texts = [
        None,
        "1 2 3",
        " ".join(words[:60]) + " you stupid idiot, worthless scum",
        " ".join(words).upper(),
        secret_text,
    ]
    cases = [(1000 + n, text, None, None, None) for n, text in enumerate(texts)]
    return with_conflicting_columns(
        docs_df.union(spark.createDataFrame(cases + cases[-1:], docs_df.schema))
    )


def test_each_stage_processes_previous_stage_output(spark, small_extract, planted):
    docs_df, outputs = planted, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == planted.dtypes
        docs_df = materialize(stage(spark, docs_df, str(small_extract)), name)
        outputs[name] = docs_df.collect()

    case_ids = {
        name: sorted(row.doc_id for row in rows if row.doc_id >= 1000)
        for name, rows in outputs.items()
    }
    assert (
        case_ids["language_id"] == [1002, 1003, 1004, 1004]
        and len(outputs["language_id"]) == planted.count() - 2
    )
    assert case_ids["toxicity"] == [1003, 1004, 1004]
    assert case_ids["near_duplicates"] == case_ids["secret_scan"] == [1004]
    (masked_row,) = (row for row in outputs["secret_scan"] if row.doc_id == 1004)
    assert masked_row.text.endswith("password=[SECRET]") and masked_row.n_chars == len(
        masked_row.text
    )
    assert {row.doc_id for row in outputs["packing"]} == {
        row.doc_id for row in outputs["near_duplicates"]
    }
    assert len(outputs["secret_scan"]) > 0.7 * planted.count()


def test_unlabelled_documents_without_secrets_pass_through_unchanged(
    spark, small_extract, planted
):
    docs_df = planted.filter("doc_id = 1002")
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.mask_secrets):
        assert stage(spark, docs_df, str(small_extract)).collect() == docs_df.collect()


def test_pipeline_handles_empty_corpus(spark, small_extract, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(str(small_extract / table)).limit(0).write.parquet(
            str(tmp_path / table)
        )
    layout_df = corpus_pipeline.run(spark, str(tmp_path))
    assert layout_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert layout_df.isEmpty()
