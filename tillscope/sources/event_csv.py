"""Readers for the shop's CSV event logs.

Schemas vary between logs, so each file is parsed using its own header: fields are matched by
exact name, and missing columns are null. Files with identical headers share one scan.

Every data line with more than spaces and tabs yields one event, however malformed or long it is.
Fields are read as strings and cast individually, so an invalid field becomes null without
affecting the others.
"""

import csv
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    url_decode,
    when,
)

from tillscope.functions.money import parse_price
from tillscope.operators.prepare import union_batches
from tillscope.schema import EVENT_KEY_COLUMNS, REPORT_COLUMNS
from tillscope.sources.text_logs import LineReader

_ID_COLUMNS = ("product_id", "category_id", "user_id")
# An RFC 4180 field and its comma. Possessive quantifiers avoid stack overflows on long lines.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

Records = list[tuple[list[str], DataFrame]]


def _parse_header(header: str) -> list[str]:
    return next(csv.reader([header])) or [""]


def _split_fields(line: Column, expected_count: int) -> Column:
    """Split a line into fields, keeping quotes. Most lines have none and take the fast path."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), quoted_fields).otherwise(
        split(line, ",", expected_count + 1)
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"')
    return (
        when(field.isin("", '"', '""'), None).when(is_quoted, unquoted).otherwise(field)
    )


def _cast_field(name: str, field: Column) -> Column:
    text = _unquote_field(field)
    if name in _ID_COLUMNS:
        return text.try_cast("long")
    return parse_price(text) if name == "price" else text


def _extract_log_name(in_folder: bool) -> Column:
    encoded = substring_index(
        substring_index("file", "/", -2 if in_folder else -1), "/", 1
    )
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(col("file").contains("%"), decoded).otherwise(encoded)


def _read_records(spark: SparkSession, logs: Sequence[str] | str) -> Records:
    """Return column names and a (``file_name``, ``line``, ``fields``) DataFrame per header."""
    if not logs:
        raise ValueError("no logs given")
    reader = LineReader(spark)
    paths_by_header = defaultdict(list)
    for group in reader.headers([logs] if isinstance(logs, str) else logs):
        paths_by_header[group.header, group.in_folder] += group.paths

    line, records = col("line"), []
    is_event = ~col("is_header") & (line.contains(",") | line.rlike(r"[^ \t]"))
    for (header, in_folder), paths in paths_by_header.items():
        # Without the one-element explode, every downstream filter would split the line again.
        fields = explode(array(_split_fields(line, len(_parse_header(header))))).alias(
            "fields"
        )
        lines_df = reader.read(paths).filter(is_event)
        records_df = lines_df.select(
            _extract_log_name(in_folder).alias("file_name"), line, fields
        )
        records.append((_parse_header(header), records_df))
    return records


def _align_records(records: Records, field_names: Collection[str]) -> DataFrame:
    """Union all records, projecting the requested fields as ``field_0``, ``field_1`` and so on.

    Only this step depends on the header, so the casts are planned once for all headers.
    """

    def project_fields(header_names: list[str], df: DataFrame) -> DataFrame:
        indices = (
            header_names.index(name) if name in header_names else "NULL"
            for name in field_names
        )
        field_exprs = (
            f"get(fields, {index}) AS field_{n}" for n, index in enumerate(indices)
        )
        fits_header = f"size(fields) = {len(header_names)} AS fits_header"
        return df.selectExpr("file_name", "line", fits_header, *field_exprs)

    return union_batches(
        project_fields(header_names, df) for header_names, df in records
    )


def _build_event_columns(column_map: Mapping[str, str]) -> list[Column]:
    """Cast the fields from :func:`_align_records`. ``column_map`` maps header to output names."""
    indexed = enumerate(column_map.items())
    return [
        _cast_field(name, col(f"field_{n}")).alias(column)
        for n, (name, column) in indexed
    ]


def _identity_mapping(names: Iterable[str]) -> dict[str, str]:
    return {name: name for name in names}


def read_event_csv(
    spark: SparkSession,
    logs: Sequence[str] | str,
    columns: Sequence[str] = REPORT_COLUMNS,
) -> DataFrame:
    """Read events with ``file_name`` and the requested columns, by default the report columns.

    IDs are cast to integers and prices to exact cents. All other columns, including
    ``event_time``, remain strings.
    """
    column_map = _identity_mapping(columns)
    return _align_records(_read_records(spark, logs), column_map).select(
        "file_name", *_build_event_columns(column_map)
    )


def read_all_columns(spark: SparkSession, logs: Sequence[str] | str) -> DataFrame:
    """Read the nine event columns, any extra columns found in the headers, and ``log_file``.

    Spark column names are case-insensitive, so colliding extra columns get underscores appended.
    """
    records = _read_records(spark, logs)
    columns = _identity_mapping(EVENT_KEY_COLUMNS)
    for name in sorted(
        {name for names, _ in records for name in names if name} - set(columns)
    ):
        used_names = {"log_file", *map(str.lower, columns.values())}
        columns[name] = name
        while columns[name].lower() in used_names:
            columns[name] += "_"
    log_file = col("file_name").alias("log_file")
    return _align_records(records, columns).select(
        *_build_event_columns(columns), log_file
    )


def read_event_lines(spark: SparkSession, logs: Sequence[str] | str) -> DataFrame:
    """Read the nine event columns with the metadata needed to validate each event.

    ``line`` is the raw text, and ``fits_header`` is true if its field count matches the header's.
    """
    column_map = _identity_mapping(EVENT_KEY_COLUMNS)
    aligned_df = _align_records(_read_records(spark, logs), column_map)
    return aligned_df.select(
        "file_name", *_build_event_columns(column_map), "line", "fits_header"
    )
