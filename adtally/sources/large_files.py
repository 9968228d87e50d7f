"""Split large JSON and CSV files into record-aligned chunks, using multiple tasks per file.

Record boundaries cannot be detected from an arbitrary offset, because it may fall inside a
quoted string. Each byte range is therefore first summarised for both starting states. Chaining
a file's summaries gives the actual parser state at the start of each range, from which each task
finds the first record boundary in its range. Chunks run from one such boundary to the next.
"""

import json
import math
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    bit_xor,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtally.scratch import materialize
from adtally.session import ship_module_to_executors
from adtally.sources.task_files import resolve_uri

ship_module_to_executors(__name__)

_BYTES_PER_TASK = 128 * 1024 * 1024
_INITIAL_LOOKAHEAD_BYTES = 16 * 1024
_MAX_CHUNK_BYTES = 1024 * 1024 * 1024
_BOUNDARIES_SCHEMA = "cut bigint, opens bigint, closes array<bigint>"
_PARSER_STATE_TYPE = "struct<quoted: boolean, depth: bigint>"


class _JsonSplitter:
    """Split JSON at the commas directly inside the record array, referred to as the body.

    The body is the top-level array or, in a top-level object, the array under one of
    ``list_keys``. In the latter case, the surrounding envelope is repeated in every chunk.
    """

    # A range never starts right after a backslash, so escape sequences are never split.
    range_edge = re.compile(rb"[^\\]")

    _FILLING = bytes(set(range(256)) - set(b'"[]{}'))

    _LIST_IN_OBJECT = 3

    def __init__(self, list_keys: Sequence[str]) -> None:
        key_regex = "|".join(
            re.escape(json.dumps(key, ensure_ascii=False)) for key in list_keys
        )
        self._list_key = (
            re.compile(rf"[{{,]\s*(?:{key_regex})\s*:\s*\Z".encode())
            if key_regex
            else None
        )

    @staticmethod
    def _trace(
        data: bytes, quoted: bool, skip: bytes = b""
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the quote state and nesting depth delta of each byte not in ``skip``."""
        masked = data.replace(b"\\\\", b"__").replace(b'\\"', b"__")
        codes = np.frombuffer(masked.translate(None, skip), np.uint8)
        is_quoted = np.logical_xor.accumulate(codes == ord('"')) ^ quoted
        # Braces count double, so a depth of 1 always means directly inside a top-level array.
        deltas = np.zeros(256, np.int8)
        deltas[list(b"[]{}")] = 1, -1, 2, -2
        return is_quoted, deltas[codes] * ~is_quoted

    def effect(self, data: bytes, quoted: bool) -> dict:
        is_quoted, deltas = self._trace(data, quoted, skip=self._FILLING)
        ends_quoted = bool(is_quoted[-1]) if is_quoted.size else quoted
        return {"quoted": ends_quoted, "depth": int(deltas.sum())}

    def _first_comma(
        self, data: bytes, quoted: bool, depth: int, target_depth: int = 1
    ) -> int | None:
        is_quoted, deltas = self._trace(data, quoted)
        is_comma = np.frombuffer(data, np.uint8) == ord(",")
        offsets = np.flatnonzero(
            is_comma & ~is_quoted & (deltas.cumsum() + depth == target_depth)
        )
        return int(offsets[0]) + 1 if offsets.size else None

    def _follows_list_key(self, file: pa.NativeFile, offset: int) -> bool:
        length = min(offset, 256)
        return bool(self._list_key.search(file.read_at(length, offset - length)))

    def landmarks(
        self, file: pa.NativeFile, start: int, end: int, quoted: bool, depth: int
    ) -> dict:
        """Find a range's first split point (``cut``) and any array bounds in a top-level object."""
        root_offset = _search(
            file, 0, lambda data: _match_end(re.search(rb"[\[{]", data))
        )
        if file.read_at(1, root_offset - 1) != b"{":
            find_offset = partial(self._first_comma, quoted=quoted, depth=depth)
            return {"cut": _search_range(file, start, end, find_offset)}
        if self._list_key is None:
            return {}
        data = file.read_at(end - start, start)
        _, deltas = self._trace(data, quoted)
        depths = deltas.cumsum() + depth
        array_starts = start + np.flatnonzero(
            (deltas == 1) & (depths == self._LIST_IN_OBJECT)
        )
        array_ends = start + np.flatnonzero(
            (deltas == -1) & (depths == self._LIST_IN_OBJECT - 1)
        )
        body_starts = (
            pos + 1
            for pos in array_starts.tolist()
            if self._follows_list_key(file, pos)
        )
        boundary = self._first_comma(data, quoted, depth, self._LIST_IN_OBJECT)
        return {
            "cut": boundary and start + boundary,
            "opens": max(body_starts, default=None),
            "closes": array_ends,
        }

    def piece(
        self, file: pa.NativeFile, start: int, end: int, body: dict | None
    ) -> bytes:
        prefix, suffix = b"[", b"]"
        if body:
            prefix = file.read_at(body["start"], 0)
            suffix = file.read_at(file.size() - body["end"], body["end"])
        data = file.read_at(end - start, start)
        return (prefix if start else b"") + (
            data if end == file.size() else data[:-1] + suffix
        )


class _CsvSplitter:
    """Split CSV at line breaks outside quoted cells."""

    range_edge = re.compile(rb"\n")

    # A quote opens a quoted cell only at the start of a cell.
    _QUOTES = rb'(?<=[^,\n])"|"(?:[^"]++|"")*+"'
    _BALANCED = re.compile(rb'(?:[^"]++|%s)*+' % _QUOTES)
    _LINE = re.compile(rb'(?:[^"\n]++|%s)*+\n' % _QUOTES)
    _HEADER = re.compile(rb"(?:\r?\n)*+" + _LINE.pattern)

    def effect(self, data: bytes, quoted: bool) -> dict:
        return {
            "quoted": not self._BALANCED.fullmatch(b'"' * quoted + data),
            "depth": 0,
        }

    def landmarks(
        self, file: pa.NativeFile, start: int, end: int, quoted: bool, depth: int
    ) -> dict:
        def find_line_end(data: bytes) -> int | None:
            match = self._LINE.match(b'"' * quoted + data)
            return match and match.end() - quoted

        return {"cut": _search_range(file, start, end, find_line_end)}

    def piece(self, file: pa.NativeFile, start: int, end: int, body: None) -> bytes:
        header_end = _search(file, 0, lambda data: _match_end(self._HEADER.match(data)))
        start = max(start, header_end)
        end = max(end, header_end)
        return file.read_at(header_end, 0) + file.read_at(end - start, start)


def _match_end(match: re.Match | None) -> int | None:
    return match and match.end()


def _search_range(
    file: pa.NativeFile,
    start: int,
    end: int,
    find_offset: Callable[[bytes], int | None],
) -> int | None:
    """Grow the lookahead exponentially, up to ``end``, until ``find_offset`` finds a match."""
    lookahead = _INITIAL_LOOKAHEAD_BYTES
    while (
        offset := find_offset(file.read_at(min(lookahead, end - start), start))
    ) is None:
        if start + lookahead >= end:
            return None
        lookahead *= 4
    return start + offset


def _search(
    file: pa.NativeFile, start: int, find_offset: Callable[[bytes], int | None]
) -> int:
    """Return the first matching offset from ``start`` on, or the file size if there is none."""
    return _search_range(file, start, file.size(), find_offset) or file.size()


def _align_offset(
    file: pa.NativeFile, offset: int, splitter: _JsonSplitter | _CsvSplitter
) -> int:
    """Advance an offset to the nearest valid range start."""
    if offset == 0 or offset >= file.size():
        return min(offset, file.size())
    return _search(
        file, offset - 1, lambda data: _match_end(splitter.range_edge.search(data))
    )


def _map_ranges(
    ranges_df: DataFrame, added_ddl: str, read_fn: Callable[[pa.NativeFile, dict], dict]
) -> DataFrame:
    """Open each range's file on an executor and add the columns returned by ``read_fn``."""
    schema = StructType([*ranges_df.schema, *StructType.fromDDL(added_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            fs, path = resolve_uri(row["file_path"])
            with fs.open_input_file(path) as file:
                yield pa.RecordBatch.from_pylist(
                    [row | read_fn(file, row)], arrow_schema
                )

    return ranges_df.mapInArrow(read_ranges, schema)


def _with_parser_states(summaries_df: DataFrame) -> DataFrame:
    """Chain each file's range summaries to compute the parser state ``before`` each range."""
    file_window = Window.partitionBy("file_path").orderBy("start")
    outside = col("from_outside")
    inside = col("from_inside")
    # A range resets, preserves or toggles the quote state. Its end state is therefore the XOR
    # of ``from_outside.quoted`` over all ranges since the last reset, inclusive.
    reset_window = Window.partitionBy("file_path", "forcings").orderBy("start")
    began_quoted = lag("quoted", default=False).over(file_window)
    depth = F.sum(when(col("began_quoted"), inside.depth).otherwise(outside.depth))
    initial_state = struct(
        lit(False).alias("quoted"), lit(0).cast("bigint").alias("depth")
    )
    return (
        summaries_df.withColumn(
            "forcings", count_if(outside.quoted == inside.quoted).over(file_window)
        )
        .withColumn(
            "quoted", bit_xor(outside.quoted.cast("int")).over(reset_window) == 1
        )
        .withColumn("began_quoted", began_quoted)
        .withColumn("after", struct("quoted", depth.over(file_window).alias("depth")))
        .withColumn("before", coalesce(lag("after").over(file_window), initial_state))
        .select(*summaries_df.drop("from_outside", "from_inside").columns, "before")
    )


def _boundaries_to_chunks(boundaries_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Derive each file's ``body`` and chunk offsets (``first``, ``last``) from its boundaries."""
    file_window = Window.partitionBy("file_path")
    boundary = col("cut")
    start = col("body_start")
    end = col("body_end")
    candidate_ends = F.filter("closes", lambda offset: offset >= start)
    # Repeating a large envelope in every chunk would cost more than reading the file unsplit.
    can_split = boundary.between(start, end) & (
        col("length") - (end - start) <= 4 * chunk_bytes
    )
    valid_boundary = when(
        (isnull("closes") | can_split) & (boundary < col("length")), boundary
    )
    chunk_starts = array_compact(array(when(col("start") == 0, 0), valid_boundary))
    return (
        boundaries_df.withColumn("body_start", F.max("opens").over(file_window))
        .withColumn("body_end", F.min(array_min(candidate_ends)).over(file_window))
        .withColumn(
            "body", when(end >= 0, struct(start.alias("start"), end.alias("end")))
        )
        .withColumn("first", explode(chunk_starts))
        .withColumn(
            "last", coalesce(lead("first").over(file_window.orderBy("first")), "length")
        )
    )


def split_into_chunks(
    files_df: DataFrame,
    file_format: str,
    chunk_bytes: int,
    list_keys: Sequence[str] = (),
) -> DataFrame:
    """Read files as self-contained JSON or CSV chunks of roughly ``chunk_bytes`` each.

    Expects ``file_path`` and ``length`` columns, and adds each chunk's ``content`` and start
    offset, ``first``. Only chunk metadata is shuffled, never the content. An unsplittable span
    larger than 1 GiB fails the job with an error naming the file.
    """
    splitter = _JsonSplitter(list_keys) if file_format == "json" else _CsvSplitter()

    def align_range(file: pa.NativeFile, row: dict) -> list[int]:
        return [
            _align_offset(file, row["start"] + offset, splitter)
            for offset in (0, chunk_bytes)
        ]

    def summarise_range(file: pa.NativeFile, row: dict) -> dict:
        start, end = align_range(file, row)
        data = file.read_at(end - start, start)
        return {
            "from_outside": splitter.effect(data, quoted=False),
            "from_inside": splitter.effect(data, quoted=True),
        }

    def find_boundaries(file: pa.NativeFile, row: dict) -> dict:
        return splitter.landmarks(file, *align_range(file, row), **row["before"])

    def read_chunk(file: pa.NativeFile, row: dict) -> dict:
        if row["last"] - row["first"] > _MAX_CHUNK_BYTES:
            raise ValueError(
                f"{row['file_path']} has a record that is too large to read"
            )
        return {"content": splitter.piece(file, row["first"], row["last"], row["body"])}

    starts = sequence(lit(0), col("length") - 1, lit(chunk_bytes))
    ranges_df = files_df.withColumn("start", explode(starts))
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism, math.ceil(ranges_df.count() * chunk_bytes / _BYTES_PER_TASK)
    )
    summaries_df = _map_ranges(
        ranges_df.repartition(num_tasks),
        f"from_outside {_PARSER_STATE_TYPE}, from_inside {_PARSER_STATE_TYPE}",
        summarise_range,
    )
    states_df = _with_parser_states(summaries_df).repartition(num_tasks)
    boundaries_df = _map_ranges(states_df, _BOUNDARIES_SCHEMA, find_boundaries)
    chunks_df = _boundaries_to_chunks(boundaries_df, chunk_bytes).select(
        *files_df.columns, "body", "first", "last"
    )
    content_df = _map_ranges(
        materialize(chunks_df).repartition(num_tasks), "content binary", read_chunk
    )
    return content_df.select(*files_df.columns, "first", col("content").cast("string"))
