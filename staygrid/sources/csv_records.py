"""Parse CSV files into records that retain their raw text and their own file's header.

Spark's CSV reader assumes a single header and line ending, and discards the original quoting. This module
parses small files whole, map-side. Other files are read line by line, and multiline records are
reassembled with a window partitioned by file, or by split for large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, first, last, struct, zeroifnull

from staygrid import runtime
from staygrid.runtime import (
    materialize_as_table,
    repartition_by_keys,
    estimate_task_count,
)

_QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_QUOTED_TEXT_PATTERN}\z"
_FIELD_IN_FILE_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}"?+)?+[^,\n]*+'
_RECORD_PATTERN = rf"({_FIELD_IN_FILE_PATTERN}(?:,{_FIELD_IN_FILE_PATTERN})*+)\n?"
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)\z"

# Bytes of line data that use about as much memory as one narrow row, given that lines are sorted several times.
_BYTES_PER_ROW = 32
# Large files are divided into this many sections per task, so hash partitioning balances the splits across tasks.
_SECTIONS_PER_TASK = 16
# Conservative record size estimate for files that have not been read yet.
_BYTES_PER_RECORD = 8


def split_fields_sql(record: str) -> str:
    """Build SQL that splits a record into fields and unquotes them. Quotes inside an unquoted field are literal."""
    unescaped = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    unquoted = (
        f"""if(startswith(field, '"') AND endswith(field, '"'), {unescaped}, field)"""
    )
    parsed = f"transform(regexp_extract_all(',' || {record}, r',({_FIELD_PATTERN})'), field -> {unquoted})"
    return f"""if(contains({record}, '"'), {parsed}, split({record}, ','))"""


def _strip_trailing_cr_sql(text: str) -> str:
    return f"if(endswith({text}, char(13)), left({text}, length({text}) - 1), {text})"


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes when it starts outside (``if_closed``) or inside them (``if_open``)."""
    has_quote = """contains(line, '"')"""
    return lines.selectExpr(
        "*",
        f"{has_quote} AND line RLIKE r'{_ENDS_IN_QUOTES_PATTERN}' AS if_closed",
        f"""NOT {has_quote} OR '"' || line RLIKE r'{_ENDS_IN_QUOTES_PATTERN}' AS if_open""",
    )


def _assemble_multiline_records(
    lines: DataFrame, tasks: int | None, *keys: str
) -> DataFrame:
    """Concatenate each line that ends inside quotes with the next line in its ``keys`` group.

    A line either resets the quote state regardless of the incoming state, preserves it or toggles it.
    The state is therefore derived from the last reset and the number of toggles since.
    The ``head`` column holds the position and fields of the group's first record.
    """
    window = Window.partitionBy(*keys).orderBy("place")
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    reset_state = expr("if(if_closed = if_open, int(if_open) + flips, NULL)")
    return (
        _with_quote_states(repartition_by_keys(lines, tasks, *keys))
        .withColumn(
            "flips", F.sum(expr("int(if_closed AND NOT if_open)")).over(cumulative)
        )
        .withColumn(
            "ends",
            1
            - (
                zeroifnull(last(reset_state, ignorenulls=True).over(cumulative))
                + col("flips")
            )
            % 2,
        )
        .withColumn("number", F.sum("ends").over(cumulative) - col("ends"))
        .groupBy(*keys, "number")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(place, line))).line, char(10)) AS text"
            )
        )
        .selectExpr(
            *keys, "number AS place", f"{_strip_trailing_cr_sql('text')} AS record"
        )
        .filter("record != ''")
        .withColumn(
            "head",
            first(
                struct("place", expr(split_fields_sql("record")).alias("names"))
            ).over(cumulative),
        )
    )


def _assign_sections_to_splits(lines: DataFrame) -> DataFrame:
    """Assign each ``file`` and ``section`` to a split (``part``). No record spans splits, and split 0 has the header.

    A section starts a new split if the last preceding line that can change the quote state always ends outside quotes.
    """
    window = Window.partitionBy("file").orderBy("section")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    may_start_in_quotes = (
        last("may_end_open", ignorenulls=True).over(preceding).eqNullSafe(True)
    )
    return (
        _with_quote_states(lines)
        .groupBy("file", "section")
        .agg(
            expr(
                "max_by(if_closed, if(if_closed OR NOT if_open, place.line, NULL)) AS may_end_open"
            ),
            expr("bool_or(line NOT IN ('', char(13))) AS has_text"),
        )
        .withColumn("is_cut", F.max("has_text").over(preceding) & ~may_start_in_quotes)
        .select(
            "file",
            "section",
            F.sum(expr("if(is_cut, 1, 0)")).over(window).alias("part"),
        )
    )


def _assemble_records_by_split(
    lines: DataFrame, large_files: DataFrame, lines_per_section: int, tasks: int
) -> DataFrame:
    """Assemble the records of all files, splitting large files across tasks at record boundaries."""
    # Materialize the lines because their IDs are nondeterministic and could change on a rescan.
    section_expr = (
        f"struct(place.block, place.line div {lines_per_section} AS number) AS section"
    )
    staged_lines = materialize_as_table(lines).selectExpr("*", section_expr)
    splits = materialize_as_table(
        _assign_sections_to_splits(
            staged_lines.join(broadcast(large_files), "file", "left_semi")
        )
    )
    lines_with_split = staged_lines.join(
        broadcast(splits), ["file", "section"], "left"
    ).drop("section")

    first_records = _assemble_multiline_records(
        lines_with_split.filter("part = 0"), tasks, "file"
    ).filter("place = head.place")
    headers = materialize_as_table(first_records.select("file", "head.names"))
    records = _assemble_multiline_records(lines_with_split, tasks, "file", "part").join(
        broadcast(headers), "file", "left"
    )
    return records.withColumn(
        "head", expr("if(part > 0, struct(-1L AS place, names), head)")
    )


def _multiline_records(lines: DataFrame) -> DataFrame:
    """Assemble records using enough tasks to keep the lines in memory, splitting files too large for one task.

    Spark would size partitions by shuffle bytes, a poor proxy for memory use because lines compress so well.
    """
    file_stats = lines.groupBy("file").agg(
        expr("sum(octet_length(file) + octet_length(line)) AS size"),
        expr("count(*) AS line_count"),
    )
    total_bytes, max_file_bytes, line_count = file_stats.selectExpr(
        "zeroifnull(sum(size))", "max(size)", "sum(line_count)"
    ).first()
    tasks = estimate_task_count(lines.sparkSession, total_bytes / _BYTES_PER_ROW)
    if not tasks or max_file_bytes <= total_bytes // tasks:
        return _assemble_multiline_records(lines, tasks, "file")
    lines_per_section = max(line_count // (tasks * _SECTIONS_PER_TASK), 1)
    return _assemble_records_by_split(
        lines,
        file_stats.filter(f"size > {total_bytes // tasks}").select("file"),
        lines_per_section,
        tasks,
    )


def _parse_whole_files(files: DataFrame) -> DataFrame:
    """Parse the ``content`` of each ``file`` into the same records as the line-based parser, without a sort."""
    strip_bom = "if(startswith(content, X'EFBBBF'), substring(content, 4), content)"
    strip_trailing_lf = "if(endswith(content, X'0A'), substring(content, 1, length(content) - 1), content)"
    split_records = f"""if(contains(text, '"'), regexp_extract_all(text, r'{_RECORD_PATTERN}'), split(text, char(10)))"""
    return (
        files.withColumn("content", expr(strip_bom))
        .withColumn("content", expr(strip_trailing_lf))
        # Regex functions would replace invalid UTF-8 bytes, so parse such files as ISO-8859-1 (one character per byte).
        .withColumn("is_utf8", expr("is_valid_utf8(string(content))"))
        .withColumn(
            "text", expr("if(is_utf8, string(content), decode(content, 'ISO-8859-1'))")
        )
        .withColumn("texts", expr(split_records))
        .withColumn(
            "texts",
            expr(
                "if(is_utf8, texts, transform(texts, one -> string(encode(one, 'ISO-8859-1'))))"
            ),
        )
        .withColumn(
            "records",
            expr(
                f"array_remove(transform(texts, one -> {_strip_trailing_cr_sql('one')}), '')"
            ),
        )
        .withColumn(
            "head",
            expr(f"struct(0 AS place, {split_fields_sql('get(records, 0)')} AS names)"),
        )
        # With a non-outer explode, Spark would parse each file a second time to check that it has records.
        .selectExpr("file", "posexplode_outer(records) AS (place, record)", "head")
        .filter("place IS NOT NULL")
    )


def _read_lines(spark: SparkSession, path: str, of_files: str = "true") -> DataFrame:
    text = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return text.filter(of_files).selectExpr(
        "_metadata.file_path AS file",
        "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS line) AS place",
        "value AS line",
    )


def _read_records_by_file_size(spark: SparkSession, path: str) -> DataFrame:
    """Parse uncompressed files that fit in one section whole, in tasks of bounded size, and the rest line by line."""
    section_bytes = runtime.ROWS_PER_TASK * _BYTES_PER_ROW // _SECTIONS_PER_TASK
    is_small = f"(_metadata.file_size <= {section_bytes} AND _metadata.file_name NOT RLIKE r'{_COMPRESSED_FILE_PATTERN}')"
    all_files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    small_bytes, other_file_count = all_files.selectExpr(
        f"sum(if({is_small}, length, 0))", f"count_if(NOT {is_small})"
    ).first()
    if not small_bytes:
        return _multiline_records(_read_lines(spark, path))

    small_files = all_files.filter(is_small).selectExpr(
        "_metadata.file_path AS file", "content"
    )
    tasks = estimate_task_count(spark, small_bytes / _BYTES_PER_RECORD)
    if tasks and small_files.rdd.getNumPartitions() < tasks:
        small_files = repartition_by_keys(small_files, tasks, "file")
    records = _parse_whole_files(small_files)
    if not other_file_count:
        return records
    return records.union(
        _multiline_records(_read_lines(spark, path, f"NOT {is_small}")).select(
            *records.columns
        )
    )


def _parse_single_line_records(lines: DataFrame) -> DataFrame:
    records = lines.selectExpr(
        "file", "place", f"{_strip_trailing_cr_sql('line')} AS record"
    ).filter("record != ''")
    first_records = records.groupBy("file").agg(
        expr("min(struct(place, record)) AS head")
    )
    headers = first_records.selectExpr(
        "file",
        f"struct(head.place, {split_fields_sql('head.record')} AS names) AS head",
    )
    return records.join(materialize_as_table(headers), "file")


def read_csv_records(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Return ``file``, ``header``, ``is_header``, ``record`` and ``fields`` for each non-empty record under ``path``.

    Records end with LF or CRLF. Each task holds one small file in memory at a time. Large and compressed files are
    split at record boundaries so their lines can be sorted in tasks of bounded size. With ``multiline=False``,
    each line is one record and fields must not contain line breaks.
    """
    records = (
        _read_records_by_file_size(spark, path)
        if multiline
        else _parse_single_line_records(_read_lines(spark, path))
    )
    return records.selectExpr(
        "file",
        "head.names AS header",
        "place = head.place AS is_header",
        "record",
        f"{split_fields_sql('record')} AS fields",
    )
