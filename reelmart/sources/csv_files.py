"""Read and write full extracts of the feeds as CSV files.

Fields map to columns by position after one header record. Lines end in LF or CRLF, empty lines are skipped, quoted
fields may contain line breaks, and a record may omit trailing fields. Malformed quoting, an extra field or an
unparsable value fails the read.

Spark's CSV parser tolerates stray and unclosed quotes, and cannot split a file with multiline records. Files of any
size are therefore read as lines, in parallel, and every record is validated against the ``csv_text`` grammar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelmart.functions import csv_text
from reelmart.operators.ordered import add_running_totals, cumulative_sum
from reelmart.operators.reshape import union_by_name
from reelmart.sources.feeds import (
    ADDITIONAL,
    BELIEFS,
    FEED_COLUMNS,
    ELICITATION,
    HISTORY,
    MOVIES,
    RECOMMENDATIONS,
)
from reelmart.storage.scratch import staged

# Source file name for each feed. It may be a single file or a directory of files, each with a header row.
FILE_NAMES = {
    MOVIES: "movies.csv",
    HISTORY: "user_rating_history.csv",
    ADDITIONAL: "ratings_for_additional_users.csv",
    BELIEFS: "belief_data.csv",
    ELICITATION: "movie_elicitation_set.csv",
    RECOMMENDATIONS: "user_recommendation_history.csv",
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a feed as typed rows. A malformed record fails the job that reads it, reporting the file and the reason."""
    columns = FEED_COLUMNS[feed]
    raw_values = {
        name: csv_text.unquote_field(f"get(fields, {index})")
        for index, name in enumerate(columns)
    }
    error_reason = when(
        col("record").contains('"') & ~csv_text.is_well_quoted(col("record")),
        "broken quoting",
    )
    error_reason = error_reason.when(col("is_header"), None).when(
        size("fields") > len(columns), "an extra field"
    )
    for name, data_type in columns.items():
        if data_type != "string":
            error_reason = error_reason.when(
                csv_text.is_unparsable(raw_values[name], data_type), f"a bad {name}"
            )
    parsed = _read_records(spark, path).withColumn(
        "fields", csv_text.split_fields_once(col("record"))
    )
    parse_error = raise_error(concat("file", lit(" has a record with "), "fault"))
    validated = parsed.withColumn("fault", explode(array(error_reason)))
    data_rows = validated.filter(
        when(isnull("fault"), ~col("is_header")).otherwise(parse_error)
    )
    return data_rows.select(
        *[
            csv_text.cast_field(raw_values[name], data_type).alias(name)
            for name, data_type in columns.items()
        ]
    )


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a new directory of CSV files that round-trip through :func:`read_csv`, except for empty strings.

    One file is written per partition of ``df``. If ``compression`` is ``gzip``, each file is read by a single task.
    """
    df.write.options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        compression=compression,
        **_CSV_OPTIONS,
    ).csv(path)


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return every CSV ``record`` with its ``file`` and an ``is_header`` flag.

    Most lines are data records regardless of position and are never shuffled. Most files contain the expected header
    exactly once, so it is identified by content. Only irregular files are rescanned, for the lines whose position
    matters: all lines if there are multiline records, and otherwise those that match the first line of such a file.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        "value",
    )
    value = col("value")
    non_empty_lines = lines.filter(_has_text())
    line_hash = xxhash64(value)
    first_line = non_empty_lines.select(line_hash).first()
    header_hash = lit(first_line[0] if first_line else None)
    irregular_files = _find_irregular_files(non_empty_lines, header_hash)

    is_irregular = col("file").isin([row.file for row in irregular_files])
    is_multiline_file = col("file").isin(
        [row.file for row in irregular_files if row.breaks]
    )
    is_header_candidate = is_irregular & line_hash.isin(
        {row.first for row in irregular_files}
    )
    is_header = ~is_irregular & (line_hash == header_hash)
    record_dfs = [
        non_empty_lines.filter(~is_multiline_file & ~is_header_candidate).select(
            "file", "value", is_header.alias("is_header")
        )
    ]
    if irregular_files:
        record_dfs.append(
            _merge_multiline_records(
                staged(
                    _add_line_numbers(
                        lines.filter(is_irregular).filter(
                            is_multiline_file | is_header_candidate
                        )
                    )
                )
            )
        )
    without_line_end = when(
        value.endswith("\r"), left(value, length(value) - 1)
    ).otherwise(value)
    return union_by_name(record_dfs).select(
        "file", "is_header", without_line_end.alias("record")
    )


def _find_irregular_files(lines: DataFrame, header_hash: Column) -> list[Row]:
    """Collect each ``file`` that has quoted line ``breaks``, an unexpected ``first`` line, or a repeated header.

    Lines are represented by their hashes. The result is no larger than the file listing Spark already holds in memory.
    """
    value = col("value")
    line_hash = xxhash64("value")
    splits = _add_line_numbers(lines).groupBy("file", "split")
    split_stats = splits.agg(
        min_by(line_hash, "line").alias("first"),
        bool_or(csv_text.has_unbalanced_quotes(value)).alias("breaks"),
        count_if(line_hash == header_hash).alias("headers"),
    )
    file_stats = split_stats.groupBy("file").agg(
        expr("min_by(first, split) first"),
        expr("any(breaks) breaks"),
        expr("sum(headers) headers"),
    )
    return file_stats.filter(
        col("breaks") | (col("first") != header_hash) | (col("headers") > 1)
    ).collect()


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a ``line`` column that orders the lines within an input split."""
    return lines.withColumn("line", monotonically_increasing_id())


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble lines into CSV records and flag the first record of each file as its header.

    Lines with an odd number of quotes alternately open and close a multiline record, so a running
    count of them identifies which multiline record each line belongs to, if any.
    """
    is_unbalanced = csv_text.has_unbalanced_quotes(col("value"))
    running_counts = {
        "odd_lines": cumulative_sum(is_unbalanced.cast("int")),
        "text_lines": cumulative_sum(_has_text().cast("int")),
    }
    in_multiline_record = is_unbalanced | (col("odd_lines") % 2 == 1)
    record_id = when(in_multiline_record, -expr("(odd_lines + 1) div 2")).otherwise(
        col("text_lines")
    )
    sorted_lines = sort_array(collect_list(struct("split", "line", "value")))
    return (
        add_running_totals(lines, ["file"], ["split", "line"], running_counts)
        .filter(in_multiline_record | _has_text())
        .groupBy("file", record_id.alias("record"))
        .agg(
            array_join(sorted_lines["value"], "\n").alias("value"),
            (F.min("text_lines") == 1).alias("is_header"),
        )
        .drop("record")
    )


def _has_text() -> Column:
    return ~col("value").isin("", "\r")
