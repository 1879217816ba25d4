"""Read a listing or an archive of CSV files into one DataFrame, matching columns by name rather than position."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from hazelot.functions.csv_text import parse_exact_values
from hazelot.operators.records import (
    filter_data_records,
    is_data_record_strict,
    split_records,
    value,
)
from hazelot.sources.inferred import InferredSchema
from hazelot.sources.pieces import read_chunks, read_parsed_chunks


def read_csv_lenient(
    files: DataFrame, columns: Sequence[str], piece_bytes: int | None = None
) -> DataFrame:
    """Return each record's ``file_name`` and the requested ``columns`` as strings.

    Records with too many fields and unreadable files are skipped. Missing fields and columns are read as null.
    """
    records = filter_data_records(
        split_records(read_chunks(files, piece_bytes), columns)
    )
    return records.select("file_name", *(value(name).alias(name) for name in columns))


def read_csv_inferred(files: DataFrame) -> DataFrame:
    """Like `read_csv_lenient`, but return ``source_file`` and every column found, named by `InferredSchema`.

    Each column gets the narrowest type compatible with its values across all files, which requires an extra pass.
    """
    chunks = read_chunks(files)
    schema = InferredSchema().widened_by(chunks)
    return schema.typed(schema.texts(chunks))


def read_csv_typed(files: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Read files written by `write_csv_per_source` losslessly. A corrupt file fails the job.

    These files are well-formed, so their records are parsed as they are read. Only chunks that are malformed or
    have different columns fall back to the much slower regex parser.
    """
    columns, fields = list(schema), col("fields")
    records = split_records(
        read_parsed_chunks(files, columns),
        columns,
        split=parse_exact_values,
        keep=["fields"],
    )
    casts = [
        coalesce(fields[name], value(name)).cast(sql_type).alias(name)
        for name, sql_type in schema.items()
    ]
    return records.filter(
        when(fields.isNull(), is_data_record_strict()).otherwise(True)
    ).select("file_name", *casts)
