import numpy as np
import pyarrow as pa
import pytest

from adtally.llm.addressable_codes import CodeFileReader, encode
from adtally.llm.arrays import Ragged
from adtally.llm.token_store import TokenStore
from tests.llm.corpora import create_documents_df, with_conflicting_columns


class CountingReader:
    def __init__(self, content: bytes) -> None:
        self.content, self.bytes_read = content, 0

    def size(self) -> int:
        return len(self.content)

    def read_at(self, num_bytes: int, offset: int) -> bytes:
        self.bytes_read += num_bytes
        return self.content[offset : offset + num_bytes]


def test_random_token_access_reads_bounded_bytes():
    rng = np.random.default_rng(0)
    ids = rng.permutation(
        np.append(rng.zipf(1.3, 1_000_001) % 50_000, np.arange(70_000))
    )
    source = CountingReader(
        encode(pa.array([7, None]), Ragged(ids, np.array([0, 5, len(ids)])))
    )
    reader = CodeFileReader(source)
    assert source.size() < 2 * len(ids)
    assert reader.doc_ids().to_pylist() == [7, None]
    assert np.array_equal(reader.tokens().values, ids)
    for position in [
        0,
        511,
        512,
        len(ids) - 1,
        ids.argmax(),
        *rng.integers(len(ids), size=2000),
    ]:
        source.bytes_read = 0
        assert reader.token(int(position)) == ids[position]
        assert source.bytes_read <= 4 * 73 + 4
    with pytest.raises(IndexError):
        reader.token(len(ids))


def test_rejects_truncated_file():
    content = encode(pa.array([1]), Ragged(np.arange(300), np.array([0, 300])))
    with pytest.raises(ValueError):
        CodeFileReader(pa.BufferReader(content[:-8]))


def test_store_concatenates_tokens_in_doc_id_order(
    spark, texts, tokenizer_file, ids_of, tmp_path
):
    rows = [(None, "nameless"), (-9, "a"), (-9, "b"), (-9, "b"), *sorted(texts.items())]
    store = TokenStore(spark, str(tmp_path / "a store"))
    store.write(
        with_conflicting_columns(create_documents_df(spark, rows[::-1])),
        tokenizer_file,
        end_id=1,
    )
    (tmp_path / "a store" / "codes" / "0000000-00000-lost.dac").write_bytes(
        b"half a file"
    )
    stream, expected = [], []
    for doc_id, text in rows:
        ids = ids_of(text)
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert store.read().orderBy("start").collect() == expected

    valid_positions = [*range(0, len(stream), 97), len(stream) - 1]
    lookup_rows = [
        (position,) for position in [*valid_positions, 0, -1, len(stream), None]
    ]
    tokens_df = store.tokens_at(spark.createDataFrame(lookup_rows, "position long"))
    assert sorted(tokens_df.collect()) == sorted(
        {(position, stream[position]) for position in valid_positions}
    )
    with pytest.raises(FileExistsError):
        store.write(create_documents_df(spark, rows), tokenizer_file, end_id=1)


def test_task_writes_long_documents_to_separate_files(spark, tokenizer_file, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        create_documents_df(spark, [(1, "word " * 500_000)] * 3),
        tokenizer_file,
        1,
        file_tokens=1000,
    )
    assert store.manifest().count() == 3
    assert sorted(store.read().select("start").collect()) == [
        (0,),
        (500_001,),
        (1_000_002,),
    ]


def test_empty_input_creates_empty_store(spark, tokenizer_file, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(create_documents_df(spark, []), tokenizer_file, end_id=1)
    assert store.read().collect() == []
