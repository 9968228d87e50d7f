import random

import pytest
from sentencepiece import SentencePieceProcessor

from adtally.llm.piece_codec import PieceModel, decode_pieces, encode_pieces
from adtally.llm.plans import PIECE_MODEL
from adtally.llm.subwords import get_vocabulary_path
from tests.llm.corpora import create_documents_df, with_conflicting_columns


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_vocabulary_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_vocabulary_path(PIECE_MODEL))


def test_encode_and_decode_match_sentencepiece(spark, texts, model, library):
    rng = random.Random(0)
    pieces = list(model.pieces)
    random_texts = [
        "".join(rng.choices(pieces[: rng.choice([300, 40_000])], k=8))
        for _ in range(4000)
    ]
    char_runs = [
        f"a{char * n}{suffix}"
        for char in " -=.\r"
        for n in range(50)
        for suffix in ("", "b")
    ]
    rows = [
        *texts.items(),
        *((None, text) for text in [*pieces, *random_texts, *char_runs]),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    encoded_df = documents_df.withColumn("ids", encode_pieces("text", model))
    actual = encoded_df.select("text", "ids", decode_pieces("ids", model)).collect()
    assert len(actual) == len(rows)
    for text, ids, decoded in actual:
        assert ids == library.encode(text or ""), text
        assert decoded == library.decode(ids)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(0)
    candidate_ids = [
        0,
        1,
        2,
        35,
        259,
        272,
        28705,
        *(3 + byte for byte in "é€🙂".encode()),
        9000,
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(3000)]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*sequences, None, [5, None]]], "ids array<int>"
    )
    decoded = [row[0] for row in ids_df.select(decode_pieces("ids", model)).collect()]
    assert decoded == [*map(library.decode, sequences), "", None]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, model, library):
    # Deliberately inject 0xFF, a byte that never occurs in valid UTF-8.
    invalid_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert invalid_df.select(encode_pieces("text", model)).first()[0] == library.encode(
        "a�b"
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        create_documents_df(spark, [])
        .select(decode_pieces(encode_pieces("text", model), model))
        .isEmpty()
    )
