"""File-level validation: one invalid record fails its whole file without affecting other files."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    isnull,
    lit,
    struct,
    when,
)

from hazelot.operators.records import (
    Normalizer,
    is_header,
    has_extra_fields,
    is_data_record,
    split_records,
)
from hazelot.operators.tuning import evaluate_once, apply_join_hint
from hazelot.session import materialize

OK = "ok"
UNREADABLE = "unreadable"

REPORT_COLUMNS = {
    "status": "string",
    "records": "bigint",
    "over_long": "bigint",
    "rows_kept": "bigint",
}

# Columns of a validated record that are required to build a file report.
VALIDATION_COLUMNS = ("file_name", "record_no", "fault", "drop_reason")

_MAX_REPORTED_FAILURES = 10


class FileValidationError(RuntimeError):
    """Raised in strict mode when one or more files fail validation."""


@dataclass(frozen=True)
class FileValidationRules:
    """The columns to read and the validation rules for one type of file.

    ``parsed`` columns are computed once per record and reused by the conditions and downstream steps. A
    file's status is the first failure that applies: unreadable, then ``header_faults``, then
    ``record_faults``, each in declaration order. ``drops`` discard individual records without failing the file.
    """

    columns: Sequence[str]
    normalize: Normalizer | None = None
    parsed: Mapping[str, Column] = field(default_factory=dict)
    header_faults: Mapping[str, Column] = field(default_factory=dict)
    record_faults: Mapping[str, Column] = field(default_factory=dict)
    drops: Mapping[str, Column] = field(default_factory=dict)

    @property
    def faults(self) -> list[str]:
        """The failure statuses, highest priority first."""
        return [UNREADABLE, *self.header_faults, *self.record_faults]

    def also_reading(self, columns: Iterable[str]) -> Self:
        """Return a copy of the rules that also reads ``columns`` for a downstream step."""
        return replace(self, columns=list(dict.fromkeys([*self.columns, *columns])))


def validate_records(pieces: DataFrame, rules: FileValidationRules) -> DataFrame:
    """Split ``pieces`` into records, adding ``fault`` (the index of the first failed rule) and ``drop_reason``."""
    records = split_records(pieces, rules.columns, rules.normalize)
    if rules.parsed:
        records = evaluate_once(records, **rules.parsed)
    fault = when(isnull("width"), rules.faults.index(UNREADABLE))
    for in_scope, conditions in (
        (is_header(), rules.header_faults),
        (is_data_record(), rules.record_faults),
    ):
        for status, condition in conditions.items():
            fault = fault.when(in_scope & condition, rules.faults.index(status))
    drop_reason = when(is_header(), None).when(has_extra_fields(), "over_long")
    for reason, condition in rules.drops.items():
        drop_reason = drop_reason.when(condition, reason)
    return records.withColumns({"fault": fault, "drop_reason": drop_reason})


def is_valid_record() -> Column:
    """Return whether a validated record belongs in the output, provided its file passes validation."""
    return (col("record_no") > 0) & col("drop_reason").isNull()


def build_file_report(validated: DataFrame, rules: FileValidationRules) -> DataFrame:
    """Aggregate validated records into each file's ``status``, ``records``, ``over_long`` and ``rows_kept``."""
    return _add_file_status(_aggregate_record_counts(validated), rules)


def build_file_report_with_partitions(
    validated: DataFrame, rules: FileValidationRules, partition: Column
) -> DataFrame:
    """Like `build_file_report`, but add ``parts``: an array of the distinct ``partition`` values in each file."""
    sums = (F.sum(name).alias(name) for name in ("records", "over_long", "rows_kept"))
    by_file = _aggregate_record_counts(validated, partition.alias("part")).groupBy(
        "file_name"
    )
    return _add_file_status(
        by_file.agg(
            F.min("fault").alias("fault"), *sums, collect_list("part").alias("parts")
        ),
        rules,
    )


def _aggregate_record_counts(validated: DataFrame, *extra_keys: Column) -> DataFrame:
    return validated.groupBy("file_name", *extra_keys).agg(
        F.min("fault").alias("fault"),
        count_if(col("record_no") > 0).alias("records"),
        count_if(col("drop_reason") == "over_long").alias("over_long"),
        count_if(is_valid_record()).alias("rows_kept"),
    )


def _add_file_status(counts: DataFrame, rules: FileValidationRules) -> DataFrame:
    fault = col("fault")
    status_columns = {
        "fault": coalesce(get(lit(rules.faults), fault), lit(OK)),
        "rows_kept": when(fault.isNull(), col("rows_kept")).otherwise(0),
    }
    return counts.withColumns(status_columns).withColumnRenamed("fault", "status")


def build_ingest_report(
    pieces: DataFrame, rules: FileValidationRules, strict: bool = False
) -> DataFrame:
    """Validate every file and return the report. If ``strict``, any failed file raises `FileValidationError`."""
    report = build_file_report(validate_records(pieces, rules), rules)
    return raise_on_failed_files(materialize(report)) if strict else report


def filter_passed_files(report: DataFrame) -> DataFrame:
    """Filter a report to the files that passed validation."""
    return report.filter(col("status") == OK)


def filter_failed_files(report: DataFrame) -> DataFrame:
    """Filter a report to the files that failed validation."""
    return report.filter(col("status") != OK)


def raise_on_failed_files(report: DataFrame) -> DataFrame:
    """Return ``report``, or raise `FileValidationError` listing the first few failed files."""
    if (
        failures := filter_failed_files(report)
        .orderBy("file_name")
        .take(_MAX_REPORTED_FAILURES)
    ):
        examples = ", ".join(f"{row.file_name} ({row.status})" for row in failures)
        raise FileValidationError(
            f"{filter_failed_files(report).count()} file(s) failed, such as {examples}"
        )
    return report


def extract_valid_rows(
    pieces: DataFrame,
    rules: FileValidationRules,
    columns: Mapping[str, Column],
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows (``file_name`` and ``columns``) of all passing files, and the file report.

    Even the last record can fail a file, so parsed records are checkpointed until the file status is known.
    This is much cheaper than parsing them twice.
    """
    row = when(
        is_valid_record(),
        struct(*(column.alias(name) for name, column in columns.items())),
    )
    validated = materialize(
        validate_records(pieces, rules).select(*VALIDATION_COLUMNS, row.alias("row"))
    )
    report = materialize(build_file_report(validated, rules))
    failures = filter_failed_files(
        raise_on_failed_files(report) if strict else report
    ).select("file_name")
    valid_rows = validated.filter(is_valid_record()).join(
        apply_join_hint(failures), "file_name", "anti"
    )
    return valid_rows.select("file_name", "row.*"), report


def get_dropped_records(pieces: DataFrame, rules: FileValidationRules) -> DataFrame:
    """Return the raw records dropped from passing files, with their ``reason`` and record number in the file."""
    is_dropped = col("drop_reason").isNotNull()
    fault = col("fault")
    records = validate_records(pieces, rules).filter(
        is_dropped | fault.isNotNull() | (col("record_no") == 0)
    )
    records = materialize(
        records.select(*VALIDATION_COLUMNS, "piece", "last_record_no", "record")
    )

    file_window = Window.partitionBy("file_name")
    piece_stats = records.groupBy("file_name", "piece", "last_record_no").agg(
        F.min(fault).alias("fault")
    )
    record_offset = F.sum("last_record_no").over(file_window.orderBy("piece")) - col(
        "last_record_no"
    )
    offsets = piece_stats.withColumns(
        {"earlier": record_offset, "fault": F.min(fault).over(file_window)}
    )
    offsets = materialize(
        offsets.filter(fault.isNull()).select("file_name", "piece", "earlier")
    )
    dropped = records.filter(is_dropped).join(
        apply_join_hint(offsets), ["file_name", "piece"]
    )
    return dropped.selectExpr(
        "file_name",
        "earlier + record_no AS record_no",
        "drop_reason AS reason",
        "record",
    )
