"""Test the plans against reference SQL or tokenizer libraries on the sample and edge-case corpora."""

import hashlib
import math
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from adtally.llm import plans
from adtally.llm.subwords import get_vocabulary_path
from tests.archives import read_table
from tests.building import get_executed_plan
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, sample_archive, texts, tmp_path_factory):
    if request.param == "sample":
        return sample_archive
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 16))[rng.integers(30, size=200)] + rng.normal(
        0, 0.1, (200, 16)
    )
    embeddings = [*vectors.tolist(), None, [0.0] * 16, [math.nan] * 16, [None] * 16]
    metadata = {"lang": "xx", "source": "", "n_chars": 0}
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text} | metadata
            for doc_id, text in texts.items()
        ],
        "embeddings": [
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(embeddings)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def documents(folder) -> dict[int, str]:
    rows = read_table(folder, "documents")
    return dict(sorted((row["doc_id"], row["text"] or "") for row in rows))


def in_fold(doc_id: int, fold: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def run_sql(statement: str, folder: str, **extra_tables: pa.Table) -> list[tuple]:
    table_names = ("documents", "embeddings")
    tables = {name: pq.read_table(f"{folder}/{name}.parquet") for name in table_names}
    with duckdb.connect() as connection:
        for name, table in (tables | extra_tables).items():
            connection.register(name, table)
        return connection.sql(statement).fetchall()


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.remove_repeated_passages, plans.REMOVE_REPEATED_PASSAGES_SQL),
        (plans.link_similar_embeddings, plans.LINK_SIMILAR_EMBEDDINGS_SQL),
        (plans.group_near_duplicates, plans.GROUP_NEAR_DUPLICATES_SQL),
    ],
    ids=["passages", "embeddings", "near duplicates"],
)
def test_plan_matches_reference_sql(spark, folder, plan, statement):
    assert_same_rows(plan(spark, folder), run_sql(statement, folder))


def test_baseline_likelihoods_match_reference_sql(spark, folder, documents):
    held_out = [in_fold(doc_id, 0, 10) for doc_id in documents]
    folds = pa.table({"doc_id": list(documents), "held_out": held_out})
    rows = plans.score_likelihood(spark, folder).collect()
    expected = run_sql(plans.UNIGRAM_SCORES_SQL, folder, folds=folds)
    assert_same_rows((row[:-1] for row in rows), expected)
    assert all(-math.inf < row.score < 0 for row in rows)


def test_quality_predictions_are_accurate_on_held_out_fold(spark, sample_archive):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table(sample_archive, "labels")
    }
    rows = plans.score_quality(spark, sample_archive).collect()
    assert all(row.held_out == in_fold(row.doc_id, 2, 4) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert sum(row.predicted == labels[row.doc_id] for row in eval_rows) >= 0.95 * len(
        eval_rows
    )


def test_packed_chunks_match_document_token_ids(spark, folder, documents, ids_of):
    expected = [
        (
            doc_id,
            start,
            len(chunk := ids[start : start + 2048]),
            checksum(chunk),
            len(ids),
        )
        for doc_id, ids in zip(documents, map(ids_of, documents.values()))
        for start in range(0, len(ids), 2048)
    ]
    assert_same_rows(
        plans.pack_sequences(spark, folder).drop("sequence_id", "offset"), expected
    )


def test_stored_token_ids_round_trip_in_order(spark, folder, documents, ids_of):
    encoded = list(map(ids_of, documents.values()))
    offsets = accumulate(map(len, encoded), initial=0)
    expected = zip(documents, offsets, map(len, encoded), map(checksum, encoded))
    assert_same_rows(plans.store_token_ids(spark, folder), expected)


def test_piece_round_trip_matches_sentencepiece(spark, folder, documents):
    tokenizer = SentencePieceProcessor(
        model_file=get_vocabulary_path(plans.PIECE_MODEL)
    )
    expected = [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(tokenizer.decode(ids)),
        )
        for doc_id, ids in zip(documents, map(tokenizer.encode, documents.values()))
    ]
    assert_same_rows(plans.round_trip_pieces(spark, folder), expected)


def test_sharding_preserves_all_documents_without_python_udfs(spark, folder, documents):
    sharded_df = plans.shard_documents(spark, folder)
    encoded = {doc_id: text.encode() for doc_id, text in documents.items()}
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]
    assert_same_rows(sharded_df.select("doc_id", "size", "text_crc32"), expected)
    sizes = Counter(row.shard for row in sharded_df.collect())
    assert (
        sorted(sizes) == list(range(40))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert "Python" not in get_executed_plan(sharded_df)
