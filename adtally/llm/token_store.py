"""Store a tokenized corpus as one stream of token ids, in files that support random access."""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, shiftright

from adtally.llm.addressable_codes import CodeFileReader, encode
from adtally.llm.arrays import Ragged
from adtally.llm.batches import slice_batches
from adtally.llm.subwords import SubwordEncoder, select_id_and_sanitized_text
from adtally.scratch import materialize
from adtally.sources.filesystem import FileSystem
from adtally.sources.task_files import resolve_uri

# Log2 of the bin size, in tokens, for the range join between positions and files.
_STRETCH_BITS = 22


def _tokenize_into_file_batches(
    batches: Iterable[pa.RecordBatch], encoder: SubwordEncoder, file_tokens: int
) -> Iterator[pa.Table]:
    """Tokenize and buffer documents, flushing once at least ``file_tokens`` ids accumulate."""
    buffer, num_tokens = [], 0
    for batch in slice_batches(batches):
        tokens = encoder.encode(batch["text"])
        buffer.append(
            pa.record_batch({"doc_id": batch["doc_id"], "ids": tokens.to_binary()})
        )
        num_tokens += len(tokens.values)
        if num_tokens >= file_tokens:
            yield pa.Table.from_batches(buffer)
            buffer, num_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


@dataclass(frozen=True)
class TokenStore:
    """A folder of ``addressable_codes`` files under ``codes`` and a ``manifest`` that lists them.

    Each task attempt writes to unique file names. The manifest is written last and lists only
    files from successful attempts, so orphan files from a lost executor are never read.
    """

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str,
        end_id: int,
        file_tokens: int = 1 << 22,
    ) -> None:
        """Write each document's token ids, terminated by ``end_id``, in ascending ``doc_id`` order.

        A null or empty text is encoded as just ``end_id``. A document is never split across files,
        regardless of length. Every row is written: null ids sort first, and rows that share an id
        are ordered by text. Other columns are ignored, and empty input creates an empty store.

        Raises:
            FileExistsError: If the folder already contains a store.
        """
        driver_fs = FileSystem(self.spark)
        if driver_fs.exists(f"{self.folder}/manifest"):
            raise FileExistsError(f"{self.folder} already holds a token store")
        codes_uri = driver_fs.create_folder(f"{self.folder}/codes")
        encoder = SubwordEncoder(self.spark, tokenizer_file, end_id)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = resolve_uri(codes_uri)
            partition_id = TaskContext.get().partitionId()
            attempt_id = uuid.uuid4().hex
            offset = 0
            for file_index, table in enumerate(
                _tokenize_into_file_batches(batches, encoder, file_tokens)
            ):
                tokens = Ragged.from_binary(table["ids"], encoder.dtype)
                file_name = f"{partition_id:07d}-{file_index:05d}-{attempt_id}.dac"
                with fs.open_output_stream(f"{root}/{file_name}") as sink:
                    sink.write(encode(table["doc_id"].combine_chunks(), tokens))
                entry = {
                    "part": partition_id,
                    "file": file_name,
                    "start": offset,
                    "n_tokens": len(tokens.values),
                }
                yield pa.RecordBatch.from_pylist([entry])
                offset += len(tokens.values)

        written_files = materialize(
            select_id_and_sanitized_text(documents)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
            .mapInArrow(
                write_partition, "part long, file string, start long, n_tokens long"
            )
        )
        # The unpartitioned window is safe here because its input has only one row per task.
        partition_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
        partition_sizes = written_files.groupBy("part").agg(
            F.sum("n_tokens").alias("size")
        )
        (
            written_files.join(
                partition_sizes.withColumn("earlier", partition_offset), "part"
            )
            .select("file", (col("earlier") + col("start")).alias("start"), "n_tokens")
            .write.parquet(f"{self.folder}/manifest")
        )

    def manifest(self) -> DataFrame:
        """Return each ``file`` with its global token offset (``start``) and ``n_tokens``."""
        schema = "file string, start long, n_tokens long"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/manifest")

    def read(self, files_per_task: int = 16) -> DataFrame:
        """Decode every document.

        Returns:
            ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and
            ``ids`` as little-endian unsigned 32-bit integers.
        """
        codes_uri = FileSystem(self.spark).uri(f"{self.folder}/codes")

        def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = resolve_uri(codes_uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_file(f"{root}/{entry['file']}") as source:
                    reader = CodeFileReader(source)
                    doc_ids, tokens = reader.doc_ids(), reader.tokens()
                columns = {
                    "doc_id": doc_ids,
                    "start": entry["start"] + tokens.bounds[:-1],
                    "n_tokens": tokens.lengths,
                    "ids": tokens.to_binary(),
                }
                yield from slice_batches([pa.record_batch(columns)], "ids")

        manifest = self.manifest()
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            manifest.count() // files_per_task,
        )
        return manifest.repartition(num_partitions).mapInArrow(
            decode_files, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position`` without decoding other tokens.

        Null and out-of-range positions are dropped.
        """
        codes_uri = FileSystem(self.spark).uri(f"{self.folder}/codes")

        def fetch_tokens(lookups: pa.Table) -> pa.Table:
            fs, root = resolve_uri(codes_uri)
            local_offsets = lookups["position"].to_numpy() - lookups["start"].to_numpy()
            with fs.open_input_file(f"{root}/{lookups['file'][0]}") as source:
                token_ids = list(
                    map(CodeFileReader(source).token, local_offsets.tolist())
                )
            return pa.table({"position": lookups["position"], "token_id": token_ids})

        last_position = col("start") + col("n_tokens") - 1
        bins = sequence(
            *(shiftright(bound, _STRETCH_BITS) for bound in ("start", last_position))
        )
        return (
            positions.select(col("position").cast("long"))
            .distinct()
            .withColumn("stretch", shiftright("position", _STRETCH_BITS))
            .join(self.manifest().withColumn("stretch", explode(bins)), "stretch")
            .filter(col("position").between(col("start"), last_position))
            .groupBy("file")
            .applyInArrow(fetch_tokens, "position long, token_id long")
        )
