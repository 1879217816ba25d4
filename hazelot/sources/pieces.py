"""Split CSV files into chunks that tasks can parse independently.

A chunk is self-contained CSV text: the file's header followed by consecutive complete records. Most files
fit in a single chunk. Large files are split so they can be parsed in parallel across the cluster.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnull,
    lag,
    last,
    lead,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    try_element_at,
    when,
)

from hazelot.functions.csv_text import (
    BYTE_ORDER_MARK,
    HEADER_LINE,
    LINE,
    RECORD,
    decode_file,
    has_balanced_quotes,
)
from hazelot.operators.tuning import evaluate_once, repartition_if_small
from hazelot.schemas import to_arrow_schema, to_ddl, quote_identifier
from hazelot.session import materialize
from hazelot.sources.filesystem import Storage
from hazelot.sources.landing import get_read_task_count

# Chunk size bounds for listed files. Within them, chunks are made small enough to keep every core busy.
MIN_CHUNK_BYTES = 2**20
MAX_CHUNK_BYTES = 16 * 2**20

_CHUNKS_PER_CORE = 8
_TYPICAL_RECORD_BYTES = 128
_TYPICAL_GZIP_RATIO = 8
_BATCH_BYTES = 2**20
_CONTENT_SCHEMA = {"file_name": "string", "piece": "bigint", "content": "binary"}
_BLOCK_SCHEMA = {
    "file_name": "string",
    "path": "string",
    "size_bytes": "bigint",
    "start": "bigint",
    "is_utf8": "boolean",
    "open_from_outside": "boolean",
    "open_from_inside": "boolean",
    "open_record_bytes": "bigint",
    "header_end": "bigint",
}
_LINE_PATTERN = re.compile(LINE.encode())
_HEADER_LINE_PATTERN = re.compile(HEADER_LINE.encode())
_COMPLETE_LINES_PATTERN = re.compile(f"(?:{LINE})*+".encode())
# Unambiguous CSV: every field is either fully quoted or contains no quotes or line breaks.
_WELL_FORMED_CSV_PATTERN = re.compile(rb'(?:"[^"]*+"(?=[",\n])|[^"\r]++(?<=[,\n]))*+')


def read_chunks(files: DataFrame, piece_bytes: int | None = None) -> DataFrame:
    """Read a listing or an archive as ``(file_name, piece, text)``, where ``piece`` orders the chunks of a file.

    Files with invalid UTF-8 or an unclosed quote are never split, so a single chunk identifies them as unreadable.
    Listed ``*.gz`` files are decompressed. The text is null if the gzip data is corrupt or the file
    was deleted after it was listed.
    """
    if "content" in files.columns:
        return _read_archive_chunks(files, piece_bytes or MIN_CHUNK_BYTES)
    return _read_listing_chunks(files, piece_bytes)


def read_parsed_chunks(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like `read_chunks`, but parse well-formed chunks of uncompressed listed files in the task that reads them.

    A parsed chunk yields one row per record, with null text and a ``fields`` struct in which only unquoted empty
    fields are null. A chunk is well-formed if its quoting is valid, its header equals ``columns`` and every
    record has that many fields. Other chunks keep their text and have null ``fields``.
    """
    if "content" in files.columns:
        return read_chunks(files).withColumn(
            "fields", lit(None).cast(_fields_type(columns))
        )
    return _read_listing_chunks(files, None, columns)


def _read_archive_chunks(archive: DataFrame, piece_bytes: int) -> DataFrame:
    """Read small files as single chunks. Split large files and repartition their chunks regardless of table size."""
    text = col("text")
    segments = col("runs")
    segment = col("run")
    files = archive.select("file_name", "content")
    is_large = octet_length("content") > piece_bytes
    small = repartition_if_small(
        files.filter(~is_large | isnull("content")), like=archive
    )
    unsplit = small.select(
        "file_name",
        lit(0).cast("bigint").alias("piece"),
        decode_file(small.content).alias("text"),
    )

    segment_pattern = (
        rf"(?:(?:\r?\n)*+{RECORD}){{1,{max(1, piece_bytes // _TYPICAL_RECORD_BYTES)}}}+"
    )
    decoded = evaluate_once(files.filter(is_large), text=decode_file(col("content")))
    decoded = evaluate_once(
        decoded,
        runs=regexp_extract_all(text, lit(segment_pattern), 0),
        header=regexp_extract(text, HEADER_LINE, 0),
    )
    splits = when(
        has_balanced_quotes(try_element_at(segments, lit(-1))), segments
    ).otherwise(array(text))
    chunks = decoded.select(
        "file_name", "header", posexplode(splits).alias("piece", "run")
    )
    text_with_header = when(col("piece") > 0, concat("header", segment)).otherwise(
        segment
    )
    chunks = chunks.select(
        "file_name", col("piece").cast("bigint"), text_with_header.alias("text")
    )
    return unsplit.union(
        chunks.repartition(archive.sparkSession.sparkContext.defaultParallelism)
    )


def _read_listing_chunks(
    files: DataFrame, piece_bytes: int | None, columns: Sequence[str] | None = None
) -> DataFrame:
    spark = files.sparkSession
    size = col("size_bytes")
    is_gzip = col("path").endswith(".gz")
    text_bytes = when(is_gzip, size * _TYPICAL_GZIP_RATIO).otherwise(size)
    stats = files.agg(
        count("*"),
        F.sum(text_bytes),
        count_if(is_gzip),
        F.max(when(is_gzip, text_bytes)),
        F.max(when(~is_gzip, text_bytes)),
    )
    file_count, total_bytes, gzip_count, max_gzip_bytes, max_plain_bytes = (
        stat or 0 for stat in stats.first()
    )
    target_chunk_bytes = total_bytes // (
        spark.sparkContext.defaultParallelism * _CHUNKS_PER_CORE
    )
    piece_bytes = piece_bytes or min(
        max(target_chunk_bytes, MIN_CHUNK_BYTES), MAX_CHUNK_BYTES
    )
    num_tasks = get_read_task_count(
        spark, file_count + total_bytes // piece_bytes, total_bytes
    )

    plain_files = files.filter(~is_gzip)
    is_large = size > piece_bytes
    full_file_range = ["0L AS header_end", "0L AS start", "bigint(NULL) AS end"]
    ranges = plain_files.filter(~is_large).selectExpr(
        "file_name", "path", *full_file_range
    )
    if max_plain_bytes > piece_bytes:
        ranges = ranges.union(
            materialize(
                _find_record_ranges(
                    plain_files.filter(is_large), piece_bytes, num_tasks
                )
            )
        )
    reader = _read_byte_ranges
    schema = to_ddl(_CONTENT_SCHEMA)
    if columns is not None:
        reader = partial(_parse_byte_ranges, columns=list(columns))
        schema = f"{schema}, fields {_fields_type(columns)}"
    contents = ranges.repartition(num_tasks).mapInArrow(reader, schema)
    if gzip_count:
        paths = (
            files.filter(is_gzip)
            .select("file_name", "path")
            .repartition(min(num_tasks, gzip_count))
        )
        decompressed = paths.mapInArrow(
            partial(_decompress_files, piece_bytes=piece_bytes), to_ddl(_CONTENT_SCHEMA)
        )
        # gzip is not splittable, but the decompressed chunks can be parsed in parallel.
        decompressed = (
            decompressed.repartition(num_tasks)
            if max_gzip_bytes > piece_bytes
            else decompressed
        )
        contents = contents.unionByName(decompressed, allowMissingColumns=True)
    return contents.withColumn("text", decode_file(col("content"))).drop("content")


def _fields_type(columns: Sequence[str]) -> str:
    return "struct<{}>".format(
        ", ".join(f"{quote_identifier(name)}: string" for name in columns)
    )


def _find_record_ranges(
    files: DataFrame, piece_bytes: int, num_tasks: int
) -> DataFrame:
    """Find record-aligned byte ranges in large files without scanning any file sequentially.

    Quoted fields can contain line breaks, so a block of lines may start inside or outside quotes.
    Each block is matched under both assumptions to determine whether it preserves, toggles or resets
    the quote state. A window over these per-block flags then resolves the actual state of each block.
    """
    offsets = sequence(lit(0).cast("bigint"), col("size_bytes") - 1, lit(piece_bytes))
    blocks = (
        files.select("file_name", "path", "size_bytes", explode(offsets).alias("start"))
        .repartition(num_tasks)
        .mapInArrow(
            partial(_describe_blocks, piece_bytes=piece_bytes), to_ddl(_BLOCK_SCHEMA)
        )
    )
    block_window = Window.partitionBy("path").orderBy("start")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    file_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    from_outside = col("open_from_outside")
    from_inside = col("open_from_inside")
    is_flipped = count_if(from_outside & ~from_inside).over(running_window) % 2 == 1
    blocks = blocks.withColumn("flipped", is_flipped)
    reset_state = last(
        when(from_outside == from_inside, from_outside != col("flipped")), True
    ).over(running_window)
    blocks = blocks.withColumn(
        "ends_open", coalesce(reset_state, lit(False)) != col("flipped")
    )
    blocks = blocks.withColumns(
        {
            "starts_open": lag("ends_open", 1, False).over(block_window),
            "readable": bool_and("is_utf8").over(file_window)
            & ~last("ends_open").over(file_window),
            "header_end": F.max("header_end").over(file_window),
        }
    )

    start = col("start")
    first_record_offset = (
        when(start == 0, start)
        .when(~col("readable") | col("header_end").isNull(), None)
        .when(col("starts_open"), start + col("open_record_bytes"))
        .otherwise(start)
    )
    boundaries = blocks.withColumn("start", first_record_offset).filter(
        start.isNotNull()
    )
    end = when(
        col("readable"), coalesce(lead("start").over(block_window), "size_bytes")
    ).otherwise(0)
    header_end = when(start > 0, col("header_end")).otherwise(0).cast("bigint")
    ranges = boundaries.select(
        "file_name", "path", header_end.alias("header_end"), "start", end.alias("end")
    )
    return ranges.filter((start == 0) | (start < col("end")))


def _describe_blocks(
    batches: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """For each ``start`` offset, yield metadata for the block of lines that begin within the next ``piece_bytes``."""
    storage = Storage()
    for file_name, path, size_bytes, start in _iter_rows(batches):
        start, block = _read_lines(
            storage, path, start, min(start + piece_bytes, size_bytes)
        )
        if start and not block:
            continue
        lines = block if start else block.removeprefix(BYTE_ORDER_MARK)
        header = None if start else _HEADER_LINE_PATTERN.match(lines)
        open_record = _LINE_PATTERN.match(b'"' + lines)
        metadata = {
            "file_name": file_name,
            "path": path,
            "size_bytes": size_bytes,
            "start": start,
            "is_utf8": _is_utf8(lines),
            "open_from_outside": _has_unclosed_quote(lines),
            "open_from_inside": _has_unclosed_quote(b'"' + lines),
            "open_record_bytes": open_record and open_record.end() - 1,
            "header_end": header and len(block) - len(lines) + header.end(),
        }
        yield pa.RecordBatch.from_pylist([metadata], to_arrow_schema(_BLOCK_SCHEMA))


def _read_lines(storage: Storage, path: str, start: int, end: int) -> tuple[int, bytes]:
    """Return the offset and bytes of the complete lines that begin in ``[start, end)``."""
    with suppress(FileNotFoundError), io.BufferedReader(storage.open(path)) as file:
        if start:
            file.seek(start - 1)
            start += len(file.readline(end - start + 1)) - 1
        if start < end:
            return start, file.read(end - start - 1) + file.readline()
    return start, b""


def _read_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the header and the bytes from ``start`` to ``end``, or to EOF if ``end`` is null."""

    def iter_contents() -> Iterator[tuple]:
        storage = Storage()
        for file_name, path, header_end, start, end in _iter_rows(batches):
            content = None
            with suppress(FileNotFoundError), storage.open(path) as file:
                length = (file.size() if end is None else end) - start
                content = file.read_at(header_end, 0) + file.read_at(length, start)
            yield file_name, start, content

    return _to_record_batches(iter_contents())


def _parse_byte_ranges(
    batches: Iterator[pa.RecordBatch], columns: list[str]
) -> Iterator[pa.RecordBatch]:
    """Like `_read_byte_ranges`, but yield parsed records instead of raw content for well-formed chunks."""
    fields = pa.field("fields", pa.struct([(name, pa.string()) for name in columns]))
    schema = to_arrow_schema(_CONTENT_SCHEMA).append(fields)
    for batch in _read_byte_ranges(batches):
        for index, (file_name, chunk_id, content) in enumerate(zip(*batch.columns)):
            records = _parse_well_formed_records(content.as_py() or b"", columns)
            if records is None:
                yield pa.record_batch(
                    [*batch.slice(index, 1).columns, pa.nulls(1, fields.type)],
                    schema=schema,
                )
                continue
            for parsed in records.to_batches():
                keys = [
                    pa.repeat(file_name, len(parsed)),
                    pa.repeat(chunk_id, len(parsed)),
                ]
                yield pa.record_batch(
                    [
                        *keys,
                        pa.nulls(len(parsed), pa.binary()),
                        parsed.to_struct_array(),
                    ],
                    schema=schema,
                )


def _parse_well_formed_records(content: bytes, columns: list[str]) -> pa.Table | None:
    """Parse a chunk into string columns, or return None if it is malformed or its header differs from ``columns``."""
    if (
        not content.endswith(b"\n")
        or b"\0" in content
        or not _WELL_FORMED_CSV_PATTERN.fullmatch(content)
    ):
        return None
    convert_options = arrow_csv.ConvertOptions(
        column_types=dict.fromkeys(columns, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    with suppress(pa.ArrowInvalid, UnicodeDecodeError):
        read_options = arrow_csv.ReadOptions(
            use_threads=False, block_size=len(content) + 1
        )
        parse_options = arrow_csv.ParseOptions(newlines_in_values=True)
        records = arrow_csv.read_csv(
            pa.BufferReader(content), read_options, parse_options, convert_options
        )
        return records if records.column_names == columns else None
    return None


def _decompress_files(
    batches: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_contents() -> Iterator[tuple]:
        storage = Storage()
        for file_name, path in _iter_rows(batches):
            for chunk_id, content in enumerate(
                _validate_gzip_chunks(
                    partial(_iter_gzip_chunks, storage, path, piece_bytes)
                )
            ):
                yield file_name, chunk_id, content

    return _to_record_batches(iter_contents())


def _iter_gzip_chunks(storage: Storage, path: str, piece_bytes: int) -> Iterator[bytes]:
    with storage.open(path) as compressed_file, gzip.open(compressed_file) as stream:
        buffer = stream.read(piece_bytes + len(BYTE_ORDER_MARK)).removeprefix(
            BYTE_ORDER_MARK
        )
        while block := stream.read(max(piece_bytes, len(buffer) // 2)):
            header, split_offset = (
                _HEADER_LINE_PATTERN.match(buffer),
                _COMPLETE_LINES_PATTERN.match(buffer).end(),
            )
            if header and split_offset > header.end():
                yield BYTE_ORDER_MARK + buffer[:split_offset]
                buffer = header[0] + buffer[split_offset:]
            buffer += block
        yield BYTE_ORDER_MARK + buffer


def _validate_gzip_chunks(
    decompress: Callable[[], Iterator[bytes]],
) -> Iterable[bytes | None]:
    """Return the chunks of a gzip file, or ``[None]`` if it is unreadable.

    Validation requires reading to EOF, so a multi-chunk file is decompressed twice rather than buffered in memory.
    """
    chunk_count = 0
    try:
        for chunk in decompress():
            chunk_count += 1
            if not _is_utf8(chunk):
                return [None]
    except (FileNotFoundError, gzip.BadGzipFile, EOFError, zlib.error):
        return [None]
    if chunk_count == 1:
        return [chunk]
    return (
        [None]
        if _has_unclosed_quote(chunk.removeprefix(BYTE_ORDER_MARK))
        else decompress()
    )


def _is_utf8(content: bytes) -> bool:
    try:
        content.decode()
    except UnicodeDecodeError:
        return False
    return True


def _has_unclosed_quote(lines: bytes) -> bool:
    return not _COMPLETE_LINES_PATTERN.fullmatch(lines + b"\n")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Group `_CONTENT_SCHEMA` rows into record batches of about `_BATCH_BYTES`."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[-1] or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(
                list(zip(*buffer)), schema=to_arrow_schema(_CONTENT_SCHEMA)
            )
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(
            list(zip(*buffer)), schema=to_arrow_schema(_CONTENT_SCHEMA)
        )
