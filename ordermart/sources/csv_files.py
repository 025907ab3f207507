"""Read and write CSV files with headers as typed DataFrames, preserving text exactly.

Every record is parsed with the grammar in `csv_text`, regardless of file size or split boundaries.
Spark's built-in CSV reader is not used: it silently repairs malformed quoting, and in multiline
mode it reads each file in a single task.
"""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    expr,
    left,
    lit,
    octet_length,
    raise_error,
    sort_array,
    struct,
    when,
)

from ordermart.functions import csv_text
from ordermart.schemas import TEXT, Table

# A record longer than this is treated as an unclosed quote and fails the load.
MAX_RECORD_BYTES = 256 * 1024 * 1024

_RFC_4180_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FILE_ID_SQL = "xxhash64(_metadata.file_path)"
_QUOTE_PARITY_SQL = """(octet_length(value) - octet_length(replace(value, '"'))) % 2"""
_STRIP_TRAILING_CR_SQL = (
    "if(endswith(value, chr(13)), left(value, length(value) - 1), value)"
)


class CsvFormatError(ValueError):
    """Raised when a file has an invalid header or malformed quoting."""


def write_csv(df: DataFrame, folder: str) -> None:
    """Export a table to a new directory of UTF-8 CSV files with headers."""
    df.write.options(
        **_RFC_4180_OPTIONS,
        header=True,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(folder)


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, using ``table``'s schema.

    Columns are matched by name, and those missing from the header are null. Records may end in LF
    or CRLF, and blank lines are skipped. Empty strings become null; no other cleaning is applied.
    An unparseable record or value fails the job, as does a quote inside an unquoted field.
    """
    lines = spark.read.text(path, lineSep="\n")
    first_line = lines.head()
    header = (
        _parse_header(first_line.value, path, table) if first_line else table.columns
    )
    is_header = _is_header_sql(header)
    irregular_ids = _find_irregular_files(lines, is_header)
    is_irregular = (
        f"{_FILE_ID_SQL} IN ({', '.join(map(str, irregular_ids))})"
        if irregular_ids
        else "false"
    )
    records = lines.where(f"NOT ({is_irregular}) AND NOT ({is_header})")
    if irregular_ids:
        records = records.union(_stitch_records(lines.where(is_irregular), path))
    raw_df = _split_records(records, header, path)
    return raw_df.selectExpr(
        *(_cast_column_sql(table, name, header) for name in table.columns)
    )


def _parse_header(line: str, path: str, table: Table) -> list[str]:
    header = next(csv.reader([line.removeprefix(csv_text.BYTE_ORDER_MARK)]))
    invalid_columns = [
        name for name in header if name not in table.columns or header.count(name) > 1
    ]
    if invalid_columns or not header:
        raise CsvFormatError(
            f"{path}: header has unknown or repeated {table.name} columns {invalid_columns}"
        )
    return header


def _is_header_sql(header: list[str]) -> str:
    """Build a SQL predicate matching header lines. The cheap first check rules out most lines."""
    matches_header = (
        f"{csv_text.clean_header(_STRIP_TRAILING_CR_SQL)} <=> '{','.join(header)}'"
    )
    return f"contains(value, '{header[0]}') AND {matches_header}"


def _with_line_positions(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "_metadata.file_path AS path",
        f"{_FILE_ID_SQL} AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        f"{_QUOTE_PARITY_SQL} AS odd",
        "value",
    )


def _find_irregular_files(lines: DataFrame, is_header: str) -> list[int]:
    """Return the IDs of files with multiline values or with data lines that match the header.

    These can't be parsed line by line. Raises if a file lacks the header or has an unclosed quote.
    """
    first_line = "min(place) FILTER (WHERE split = 0)"
    first_header = f"min(place) FILTER (WHERE split = 0 AND {is_header})"
    error_sql = f"""CASE
        WHEN {first_line} IS DISTINCT FROM {first_header} THEN 'it starts with another header'
        WHEN sum(odd) % 2 = 1 THEN 'a quote is not closed'
        WHEN max(octet_length(value)) > {MAX_RECORD_BYTES} THEN 'a record is too long'
    END AS fault"""
    irregular_sql = f"sum(odd) > 0 OR count_if({is_header}) > 1 AS irregular"
    files_df = (
        _with_line_positions(lines)
        .groupBy("path", "file")
        .agg(expr(error_sql), expr(irregular_sql))
    )
    flagged_files = files_df.where("irregular OR fault IS NOT NULL").collect()
    for row in flagged_files:
        if row.fault:
            raise CsvFormatError(f"{row.path}: {row.fault}")
    return [row.file for row in flagged_files]


def _stitch_records(lines: DataFrame, path: str) -> DataFrame:
    """Reassemble lines into records in parallel across file splits, skipping each file's header.

    A line with an odd number of quotes opens or closes a multiline value, so a running count of
    such lines identifies the record each line belongs to, regardless of split boundaries.
    """
    numbered_df = _with_running_counts(
        _with_line_positions(lines).drop("path", "place")
    )
    is_multiline = expr("odd = 1 OR odd_lines % 2 = 1")
    by_record = numbered_df.where(is_multiline).groupBy(
        "file", expr("(odd_lines + 1) DIV 2")
    )
    sizes_df = by_record.agg(F.sum(octet_length("value") + 1).alias("bytes"))
    if not sizes_df.where(col("bytes") > MAX_RECORD_BYTES).isEmpty():
        raise CsvFormatError(
            f"{path}: a quote is not closed within {MAX_RECORD_BYTES} bytes"
        )

    sorted_lines = sort_array(collect_list(struct("split", "line", "value")))["value"]
    multiline_df = by_record.agg(array_join(sorted_lines, "\n").alias("value")).select(
        "value"
    )
    after_header = expr("split > 0 OR line > 1")
    return (
        numbered_df.where(~is_multiline & after_header)
        .select("value")
        .union(multiline_df)
    )


def _with_running_counts(lines: DataFrame) -> DataFrame:
    """Add ``line`` (line number per split) and ``odd_lines`` (running odd-quote lines per file).

    Each split is read in order by a single task. The task starts from a precomputed offset, the
    number of odd-quote lines in the file's earlier splits, so no lines are shuffled.
    """
    split_offsets, file_totals = {}, Counter()
    for file_id, split, odd_count in sorted(
        lines.groupBy("file", "split").sum("odd").collect()
    ):
        split_offsets[file_id, split] = file_totals[file_id]
        file_totals[file_id] += odd_count

    def add_running_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        line_counts = Counter()
        odd_counts = dict(split_offsets)
        for batch in batches:
            line_numbers, odd_lines = np.zeros((2, batch.num_rows), np.int64)
            by_split = (
                batch.select(["file", "split"]).to_pandas().groupby(["file", "split"])
            )
            for split, indices in by_split.indices.items():
                line_numbers[indices] = line_counts[split] + np.arange(
                    1, len(indices) + 1
                )
                odd_lines[indices] = (
                    odd_counts[split] + batch["odd"].to_numpy()[indices].cumsum()
                )
                line_counts[split], odd_counts[split] = (
                    line_numbers[indices[-1]],
                    odd_lines[indices[-1]],
                )
            numbered_batch = batch.append_column("line", pa.array(line_numbers))
            yield numbered_batch.append_column("odd_lines", pa.array(odd_lines))

    schema = lines.selectExpr(
        "*", "bigint(NULL) AS line", "bigint(NULL) AS odd_lines"
    ).schema
    return lines.mapInArrow(add_running_counts, schema.toNullable())


def _split_records(records: DataFrame, header: list[str], path: str) -> DataFrame:
    """Split records into one string column per header field, skipping blank lines."""
    fields_df = (
        records.selectExpr(f"{_STRIP_TRAILING_CR_SQL} AS record")
        .where("record <> ''")
        .selectExpr("record", f"{csv_text.split_record('record')} AS fields")
    )
    parse_error = raise_error(
        concat(lit(f"{path}: bad record: "), left("record", lit(200)))
    )
    is_valid = array_size("fields") == len(header)
    validated_df = fields_df.select(
        when(is_valid, col("fields")).otherwise(parse_error).alias("fields")
    )
    return validated_df.selectExpr(
        *(
            f"{csv_text.unquote_field(f'fields[{i}]')} AS {name}"
            for i, name in enumerate(header)
        )
    )


def _cast_column_sql(table: Table, name: str, header: list[str]) -> str:
    data_type = table.schema[name].dataType
    if name not in header:
        return f"CAST(NULL AS {data_type.simpleString()}) AS {name}"
    if data_type == TEXT:
        return name
    error_sql = f"raise_error('{table.name}.{name} is no {data_type.simpleString()}: ' || {name})"
    parse_sql = csv_text.parse_value(name, data_type, csv_text.EXPORT_FORMATS)
    return f"CASE WHEN {name} IS NOT NULL THEN coalesce({parse_sql}, {error_sql}) END AS {name}"
