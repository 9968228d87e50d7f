"""Pipeline tests on a synthetic corpus with low-quality text, duplicates and shared passages."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from adtally.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus and return its directory and the texts expected after cleaning."""
    rng = random.Random(3)
    corpus_dir = tmp_path_factory.mktemp("planted")
    clean_docs = {
        doc_id: generate_words(rng, rng.randint(150, 300)) for doc_id in range(200)
    }
    passage = generate_words(rng, 60)
    clean_docs[10] += passage
    raw_docs = clean_docs | {
        doc_id: clean_docs[doc_id] + passage for doc_id in (20, 30)
    }
    raw_docs |= {200: clean_docs[1], 201: apply_random_edits(rng, clean_docs[2], 1)}
    raw_docs[202] = [
        word.encode().upper().decode() for word in clean_docs[3][:9]
    ] + clean_docs[3][9:]
    raw_docs |= {
        doc_id: [f"{w.upper()}!!" for w in generate_words(rng, 200)]
        for doc_id in range(300, 340)
    }
    documents_df = create_documents_df(
        spark, {doc_id: " ".join(words) for doc_id, words in raw_docs.items()}
    )
    metadata = {"lang": lit("xx"), "source": lit("test"), "n_chars": length("text")}
    documents_df.withColumns(metadata).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels_df = documents_df.filter("doc_id % 2 = 1").selectExpr(
        "doc_id", "int(doc_id < 300) AS quality"
    )
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir), {
        doc_id: " ".join(words) for doc_id, words in clean_docs.items()
    }


def test_pipeline_packs_only_clean_text(spark, planted, ids_of):
    corpus_dir, expected_texts = planted
    chunks = corpus_pipeline.run(spark, corpus_dir).collect()
    packed_ids = {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in chunks}
    assert packed_ids == {
        doc_id: ids_of(text) for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, planted, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, None),
        (None, "a b"),
        *[(1, "twice")] * 2,
    ]
    null_columns = {
        column: lit(None).cast("long") for column in ("lang", "source", "n_chars")
    }
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows).withColumns(null_columns)
    )
    result_df = materialize(stage(spark, documents_df, planted[0]))
    assert {row.doc_id for row in result_df.collect()} == {doc_id for doc_id, _ in rows}
    assert name == "packing" or result_df.dtypes == documents_df.dtypes
    assert stage(spark, materialize(documents_df.limit(0)), planted[0]).collect() == []
