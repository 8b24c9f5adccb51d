"""Parse CSV files into numbered records using Spark's string functions.

Ingesting third-party files requires per-file headers, per-file error handling, record positions, and splittable
reads of files with quoted line breaks. Spark's CSV reader supports none of these.

Both readers in this module return one row per record, with the columns that identify its file and:

- `header`: the file's column names, or null if the file is empty,
- `position`: the 1-based record number. Every file also has a header row at position 0,
- `record`: the raw record text,
- `fields`: the unquoted field values.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    first,
    floor,
    get,
    greatest,
    is_valid_utf8,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    posexplode_outer,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from lakekit.functions.columns import (
    column,
    evaluate_once,
    create_small_df,
    union_by_name,
)
from lakekit.scratch import materialize
from lakekit.sources.csv_format import CsvFormat

TEXT_COLUMN = "file_text"
RECORDS_PER_CHUNK = 2000
LINES_PER_BLOCK = 1000
RFC_4180 = CsvFormat()

_CONVERSIONS_PER_METHOD = 3
_MAX_CODEGEN_COLUMNS = 90

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def field_at(index: Column | int | str) -> Column:
    """Return the field at the 0-based `index`, or null if it is missing or empty (quoted or not)."""
    return nullif(get("fields", index), lit(""))


def with_typed_values(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add a `typed` struct column from the named `exprs`, evaluating each once per record.

    Spark's codegen would put all conversions in one method, which quickly exceeds the JVM's JIT size limit
    and runs several times slower. Conversions are therefore applied in small batches, unless the table is so
    wide that Spark skips whole-stage codegen.
    """
    names = list(exprs)
    batch_size = (
        _CONVERSIONS_PER_METHOD if len(names) < _MAX_CODEGEN_COLUMNS else len(names)
    )
    batches = {
        f"_typed_{start}": names[start : start + batch_size]
        for start in range(0, len(names), batch_size)
    }
    for batch, field_names in batches.items():
        df = df.withColumn(
            batch,
            evaluate_once(struct(*(exprs[name].alias(name) for name in field_names))),
        )
    typed = struct(
        *(
            col(batch)[name].alias(name)
            for batch, field_names in batches.items()
            for name in field_names
        )
    )
    return df.withColumn("typed", typed).drop(*batches)


def _normalize_file_start(text: Column, csv: CsvFormat) -> Column:
    """Strip the byte order mark and prepend `csv.missing_header` if it is set."""
    text = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    return concat(lit(f"{csv.missing_header}\n"), text) if csv.missing_header else text


def parse_header(text: Column, csv: CsvFormat = RFC_4180) -> Column:
    """Return the column names from a file's full text, or null if the file is empty."""
    return csv.fields(
        regexp_substr(_normalize_file_start(text, csv), lit(csv.record_pattern))
    )


def _with_parsed_fields(records_df: DataFrame, csv: CsvFormat) -> DataFrame:
    fields = csv.fields(col("record"))
    if csv.null_value:
        fields = transform(
            fields, lambda field: when(field == csv.null_value, "").otherwise(field)
        )
    return records_df.withColumn("fields", evaluate_once(fields))


def parse_csv_texts(files_df: DataFrame, csv: CsvFormat = RFC_4180) -> DataFrame:
    """Parse the full file contents in the `file_text` column into records, preserving other columns.

    Records are chunked and repartitioned before field parsing, so a large file is processed in parallel.
    """
    id_cols = [column(name) for name in files_df.columns if name != TEXT_COLUMN]
    all_records = regexp_extract_all(
        _normalize_file_start(col(TEXT_COLUMN), csv), lit(csv.record_pattern), 0
    )
    chunk_starts = sequence(
        lit(1), greatest(size("_records"), lit(1)), lit(RECORDS_PER_CHUNK)
    )
    chunks = transform(
        chunk_starts, lambda start: F.slice("_records", start, RECORDS_PER_CHUNK)
    )
    position = col("_chunk_no").cast("long") * RECORDS_PER_CHUNK + zeroifnull("_offset")
    records_df = (
        files_df.select(*id_cols, evaluate_once(all_records).alias("_records"))
        .withColumn("header", csv.fields(get("_records", 0)))
        .select(
            *id_cols, "header", posexplode_outer(chunks).alias("_chunk_no", "_chunk")
        )
        .repartition(*id_cols, "_chunk_no")
        .select(
            *id_cols,
            "header",
            "_chunk_no",
            posexplode_outer("_chunk").alias("_offset", "record"),
        )
    )
    return _with_parsed_fields(
        records_df.select(*id_cols, "header", position.alias("position"), "record"), csv
    )


def _validate_utf8(text: Column) -> Column:
    """Fail on invalid UTF-8, reporting `file_path`. Spark's string functions would silently corrupt such text."""
    encoding_error = raise_error(concat(lit("Not UTF-8 text: "), "file_path"))
    return when(is_valid_utf8(text), text).otherwise(encoding_error)


def _ordered_string_agg(order_col: str, text_col: str, separator: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], separator
    )


def _blocks(lines_df: DataFrame, csv: CsvFormat) -> DataFrame:
    """Group consecutive lines into `text` blocks, with the metadata to reassemble records that span blocks.

    `n_continuing` is the length of the prefix that continues the previous record if the block starts inside quotes.
    """
    text = col("text")
    block_id = struct(
        col("split"), floor(col("line_no") / LINES_PER_BLOCK).alias("run")
    )
    n_quote_bytes = octet_length(text) - octet_length(replace(text, lit(csv.quote)))
    return (
        lines_df.select(
            "_metadata.file_path",
            col("_metadata.file_block_start").alias("split"),
            "value",
        )
        .withColumn("line_no", monotonically_increasing_id())
        .groupBy("file_path", block_id.alias("block"))
        .agg(_ordered_string_agg("line_no", "value", "\n").alias("lines"))
        .select(
            "file_path",
            "block",
            concat(_validate_utf8(col("lines")), lit("\n")).alias("text"),
        )
        .withColumn("n_quotes", n_quote_bytes / len(csv.quote.encode()))
        .withColumn(
            "n_continuing",
            length(regexp_extract(text, csv.rest_of_quoted_record_pattern, 0)),
        )
        .withColumn("has_more", col("n_continuing") < length(text))
    )


def _materialize_blocks(blocks_df: DataFrame) -> DataFrame:
    """Materialize blocks so that all consumers of the same columns reuse one scan and one shuffle.

    The keys are read back as nullable. Spark would infer this null filter only below inner joins, preventing reuse.
    """
    return materialize(blocks_df).filter("file_path IS NOT NULL AND block IS NOT NULL")


def _preceding_blocks_window() -> WindowSpec:
    return (
        Window.partitionBy("file_path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _reassemble_split_records(blocks_df: DataFrame, csv: CsvFormat) -> DataFrame:
    """Return each block's complete `records`, reassembling those that span block boundaries.

    A block starts inside a quoted field if an odd number of quotes precedes it in the file. Its leading fragment
    is then moved to the nearest preceding block in which a record starts.
    """
    join_keys = ["file_path", "block"]
    window = _preceding_blocks_window()
    text = col("text")
    starts_in_quotes = zeroifnull(F.sum("n_quotes").over(window)) % 2 == 1
    owner = F.max(when(~col("is_inside") | col("has_more"), col("block"))).over(window)
    state_df = blocks_df.withColumn("is_inside", starts_in_quotes).select(
        *join_keys, "is_inside", owner.alias("owner")
    )
    flagged_df = blocks_df.join(
        state_df.filter("is_inside OR owner IS NULL"), join_keys, "left"
    )

    fragments_df = flagged_df.filter("is_inside").withColumn(
        "text", left(text, col("n_continuing"))
    )
    suffixes_df = (
        fragments_df.groupBy("file_path", "owner")
        .agg(_ordered_string_agg("block", "text", ""))
        .toDF(*join_keys, "ending")
    )
    block_text = when(col("is_inside"), substr(text, col("n_continuing") + 1))
    block_text = block_text.when(
        ~col("is_inside"), _normalize_file_start(text, csv)
    ).otherwise(text)
    records = regexp_extract_all(
        concat_ws("", block_text, "ending"), lit(csv.record_pattern), 0
    )
    return flagged_df.join(suffixes_df, join_keys, "left").select(
        *join_keys, records.alias("records")
    )


def read_csv_records(
    spark: SparkSession, path: str, file_glob: str = "*", csv: CsvFormat = RFC_4180
) -> DataFrame:
    """Read records, with their `file_path`, from one file or from the files under a folder matching `file_glob`.

    Files of any size are read in splits. Records are materialized so later passes do not extract them again.
    `is_header` flags the rows at position 0. Filtering on it avoids scanning the data records.
    """
    lines_df = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=file_glob
    ).text(path, lineSep="\n")
    reassembled_df = _reassemble_split_records(
        _materialize_blocks(_blocks(lines_df, csv)), csv
    )
    blocks_df = _materialize_blocks(
        reassembled_df.withColumns(
            {"n_records": size("records"), "first": get("records", 0)}
        )
    )

    # Attach the header to every block here, because joining on the file alone would send the whole file to one task.
    non_empty_df = blocks_df.filter("n_records > 0")
    offsets_df = non_empty_df.select(
        "file_path",
        "block",
        zeroifnull(F.sum("n_records").over(_preceding_blocks_window())).alias(
            "n_before"
        ),
        coalesce(first("first").over(_preceding_blocks_window()), "first").alias(
            "header_text"
        ),
    ).withColumn("header", csv.fields(col("header_text")))
    records_df = (
        blocks_df.join(offsets_df, ["file_path", "block"])
        .select(
            "file_path",
            "header",
            "n_before",
            posexplode("records").alias("offset", "record"),
        )
        .select(
            "file_path",
            "header",
            (col("n_before") + col("offset")).alias("position"),
            "record",
        )
        .filter("position > 0")
        .withColumn("is_header", lit(False))
    )
    # Empty files produce no rows but appear in `inputFiles()`, which uses "file:///" instead of "file:/".
    files_df = create_small_df(
        spark,
        ([uri.replace(":///", ":/", 1)] for uri in lines_df.inputFiles()),
        "file_path string",
    )
    empty_files_df = files_df.join(
        non_empty_df.select("file_path").distinct(), "file_path", "left_anti"
    )
    first_records_df = offsets_df.filter("n_before = 0").select(
        "file_path", "header", col("header_text").alias("record")
    )
    headers_df = union_by_name([first_records_df, empty_files_df]).withColumns(
        {"position": lit(0), "is_header": lit(True)}
    )
    return _with_parsed_fields(union_by_name([records_df, headers_df]), csv)
