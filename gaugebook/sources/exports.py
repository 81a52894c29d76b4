"""Batch and streaming readers for metric exports, which are CSV files with a header row."""

import csv
import io
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    from_csv,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    size,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from gaugebook.cluster.files import (
    AnyPath,
    Location,
    list_input_files,
    literal_path,
    strip_uri_scheme,
)
from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.sizing import MAX_LISTED_FILES, with_known_size
from gaugebook.cluster.skew import salted_join
from gaugebook.functions.evaluation import with_columns_once
from gaugebook.schemas import KEY_COLUMNS
from gaugebook.sources.tables import arriving_files

# Maps each export header, in the usual order, to its DataFrame column name.
EXPORT_COLUMNS = {
    "timestamp": "sample_time",
    "date": "sample_date",
    **{
        name: name
        for name in (*KEY_COLUMNS, "metric_value", "unit", "labels", "source_csv")
    },
}
OPTIONAL_HEADERS = ("date", "labels", "source_csv")
REQUIRED_HEADERS = tuple(
    header for header in EXPORT_COLUMNS if header not in OPTIONAL_HEADERS
)

# Options that make Spark's CSV parser and writer follow RFC 4180 and preserve whitespace.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Set to false if no field contains a line break, so that header detection reads only each file's first split.
LINE_BREAKS_SETTING = "spark.gaugebook.quotedLineBreaks"

# Splits an encoded name across subfolders when it exceeds the file name length limit.
NAME_PART_SEPARATOR = ",/,"

_CSV_GLOB = "*.{csv,CSV,csv.gz,csv.bz2}"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Matches a line that ends inside a quoted field. Only a quote at the start of a field is an opening quote.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
# Spark's parser fails on records with more than maxColumns fields. Lines shorter than this need no field count.
_DEFAULT_MAX_FIELDS = 20_480
# Cap on the field capacity allocated for a multiline record: 128 MB per task.
_MAX_MULTILINE_FIELDS = 2**24
# ``from_csv`` treats U+FFFF as a line terminator, so it and the escape character are escaped during parsing.
_LINE_END_SENTINEL = "\uffff"
_SENTINEL_ESCAPES = {"\ufffe": "\ufffe0", _LINE_END_SENTINEL: "\ufffe1"}


class CsvExports:
    """Reader for CSV files whose headers may differ.

    Spark's CSV reader applies one header to all files. Instead, this reader collects each file's header in a cheap
    text scan, parses the fields by position, and joins in the column positions from the headers.
    A single plan handles any number of layouts, and files stay splittable. Only a file with a line break inside a
    quoted field needs Spark's ``multiLine`` mode, which reads it in a single task.

    As usual in Spark, files whose names start with ``_`` or ``.`` are ignored.

    Args:
        paths: A file, a folder, or a list of files.
        encoded_names: Treat every file as an export with a percent-encoded name, and report the decoded name.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: AnyPath | list[str],
        encoded_names: bool = False,
    ):
        self._spark = spark
        self._file_name = _file_name(encoded_names)
        self._is_counted = (
            spark.conf.get(LINE_BREAKS_SETTING, "true").lower() != "false"
        )
        is_list = isinstance(paths, list)
        self._paths = list(map(literal_path, paths)) if is_list else [str(paths)]
        path_glob = (
            _path_glob_filter(encoded_names)
            if not is_list and Location(spark, paths).is_folder()
            else "*"
        )
        self._options = {
            "lineSep": "\n",
            "recursiveFileLookup": True,
            "pathGlobFilter": path_glob,
        }

        self._text = spark.read.options(**self._options).text(self._paths)
        self._lines = _non_empty_lines(self._text)
        first_splits = _non_empty_lines(
            self._text.filter(col("_metadata.file_block_start") == 0)
        )
        self._files = materialize(
            _profile_files(self._lines if self._is_counted else first_splits)
        )
        self._overview = _overview(self._files)
        self._multi_line_records = None
        if self._overview.n_multi_line:
            self._read_whole()

    def lines(self) -> DataFrame:
        """Return the records of files with all required columns, as string columns matched by header name.

        Empty and missing fields are null. If a file has no ``source_csv`` column, it defaults to the file name.
        """
        lines = self._with_layouts(self._lines).filter("line != layout.header_line")
        # Spark's parser is slow on records with fewer fields than it expects, so narrower files are padded.
        padded = concat(
            "line", repeat(lit(","), self._overview.width - col("layout.width"))
        )
        width = self._overview.width
        options = self._parser_options(self._overview.widest_line)
        records = _with_fields(lines.withColumn("line", padded), width, options).select(
            "file", "layout", "fields"
        )
        if self._multi_line_records is not None:
            records = records.union(
                self._with_layouts(self._multi_line_records).select(*records.columns)
            )
        positions = {
            name: get("layout.positions", index)
            for index, name in enumerate(EXPORT_COLUMNS.values())
        }
        values = {name: get("fields", position) for name, position in positions.items()}
        values["source_csv"] = when(
            positions["source_csv"] < 0, self._file_name
        ).otherwise(values["source_csv"])
        return records.select(
            self._file_name.alias("file_name"),
            extract_export_date(col("file")).alias("export_date"),
            *(value.alias(name) for name, value in values.items()),
        )

    def header_check(self) -> DataFrame:
        """Return one row per file with its path, name, ``status``, missing and extra columns, and record count."""
        files = self._files if self._is_counted else _profile_files(self._lines)
        status = (
            when(size("headers") == 0, "empty")
            .when(size(_missing_headers()) > 0, "missing_columns")
            .when(col("n_records") == 0, "no_records")
            .otherwise("ok")
        )
        return (
            list_input_files(self._text)
            .join(
                files.withColumn("file", strip_uri_scheme(col("file"))), "file", "left"
            )
            .withColumn("headers", coalesce("headers", array()))
            .select(
                _percent_decode(col("uri")).alias("path"),
                self._file_name.alias("file_name"),
                status.alias("status"),
                _missing_headers().alias("missing_columns"),
                F.filter("headers", lambda header: ~header.isin(*EXPORT_COLUMNS)).alias(
                    "extra_columns"
                ),
                coalesce("n_records", lit(0)).alias("n_records"),
            )
        )

    def require_columns(self) -> None:
        """Raise ``ValueError`` if any file's header is missing a required column."""
        if invalid := self._overview.lacking:
            raise ValueError(f"{invalid.file} lacks the columns {invalid.missing}")

    def first_export_date(self) -> date | None:
        """Return the earliest export date in the file paths, or None if they contain no dates."""
        return self._overview.first_export_date

    def _parser_options(self, n_commas: int) -> dict[str, str]:
        return {
            **CSV_DIALECT,
            "maxColumns": str(_DEFAULT_MAX_FIELDS + n_commas + self._overview.width),
        }

    def _whole_records(self, files: DataFrame, width: int) -> DataFrame:
        """Read files in ``multiLine`` mode, in batches because file pruning needs an explicit list of paths."""
        reader = self._spark.read.options(
            **self._options, **self._parser_options(self._overview.widest_record)
        )
        scan = reader.csv(self._paths, _positional_schema(width), multiLine=True)
        n_batches = self._overview.n_multi_line // MAX_LISTED_FILES.of(files) + 1

        def read_batch(index: int) -> DataFrame:
            paths = [
                row.file
                for row in files.filter(
                    pmod(xxhash64("file"), lit(n_batches)) == index
                ).collect()
            ]
            return materialize(
                _non_empty_records(scan.filter(col("_metadata.file_path").isin(paths)))
            )

        return reduce(lambda acc, df: acc.union(df), map(read_batch, range(n_batches)))

    def _read_whole(self) -> None:
        """Re-read multiline files with Spark's CSV reader, widening the schema as needed for multiline headers."""
        files = self._files.filter("is_multi_line").select("file")
        has_multiline_header = col("is_multi_line") & col("header_line").rlike(
            _UNCLOSED_QUOTE_PATTERN
        )
        aggs = F.min("place").alias("place"), min_by("fields", "place").alias("fields")
        width = self._overview.width + 1
        while True:
            records = self._whole_records(files, width)
            header_rows = materialize(
                records.groupBy("file").agg(
                    *aggs, (count("*") - 1).alias("n_whole_records")
                )
            )
            profile = self._files.join(header_rows, "file", "left")
            if profile.filter(
                has_multiline_header & (size("fields") == width)
            ).isEmpty():
                break
            width *= 4
        names = transform("fields", lambda name: coalesce(name, lit("")))
        headers = when(has_multiline_header, names).otherwise(col("headers"))
        self._files = profile.withColumns(
            {"headers": headers, "n_records": coalesce("n_whole_records", "n_records")}
        )
        self._overview = _overview(self._files)
        self._lines = salted_join(
            self._lines, with_known_size(files), ["file"], "left_anti"
        )
        self._multi_line_records = records.join(
            header_rows, ["file", "place"], "left_anti"
        )

    def _with_layouts(self, df: DataFrame) -> DataFrame:
        """Add ``layout`` and drop invalid files. The most common layout is inlined to shrink or avoid the join."""
        most_common = self._overview.commonest or Row(
            header_line="", width=1, positions=[]
        )
        layout = struct(
            *(lit(value).alias(name) for name, value in most_common.asDict().items())
        )
        if self._overview.layouts_differ:
            overrides = self._files.select(
                "file", _header_layout().alias("layout")
            ).filter(col("layout") != layout)
            df = salted_join(df, with_known_size(overrides), ["file"], "left")
            layout = coalesce("layout", layout)
        return df.withColumn("layout", layout).filter(size("layout.positions") > 0)


def watch_exports(
    spark: SparkSession,
    folder: AnyPath,
    encoded_names: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the ``path`` and ``length`` of new CSV files in a folder. Files must be moved in atomically.

    The stream does not open the files. Jobs read each micro-batch with ``CsvExports``, so every file is
    parsed with its own header and split across tasks as in batch mode.
    """
    reader = arriving_files(spark, _FILE_LISTING_SCHEMA).option(
        "pathGlobFilter", _path_glob_filter(encoded_names)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(str(folder), "binaryFile").select("path", "length")


def empty_exports(
    spark: SparkSession, folder: AnyPath, encoded_names: bool = False
) -> DataFrame:
    """Return the ``path`` and ``file_name`` of zero-byte CSV files, which Spark skips in scans and streams."""
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": _path_glob_filter(encoded_names),
    }
    files = spark.read.load(str(folder), "binaryFile", **options)
    scanned = files.select(strip_uri_scheme(col("_metadata.file_path")).alias("file"))
    empty = list_input_files(files).join(scanned, "file", "left_anti")
    return empty.select(
        _percent_decode(col("uri")).alias("path"),
        _file_name(encoded_names).alias("file_name"),
    )


def extract_export_date(path: Column) -> Column:
    """Extract the date from a partition folder such as ``export_date=2026-03-01``, falling back to the file name."""
    partition_date = substring(
        substring_index(path, "/export_date=", -1), 1, len("YYYY-MM-DD")
    )
    file_name_date = regexp_extract(
        substring_index(path, "/", -1), r"\d{4}-\d\d-\d\d", 0
    )
    return coalesce(partition_date.try_cast("date"), file_name_date.try_cast("date"))


def _path_glob_filter(encoded_names: bool) -> str:
    return "*" if encoded_names else _CSV_GLOB


def _file_name(encoded_names: bool) -> Column:
    if not encoded_names:
        return _percent_decode(substring_index("file", "/", -1))
    stored_name = substring_index(replace("file", lit(NAME_PART_SEPARATOR)), "/", -1)
    return _percent_decode(_percent_decode(stored_name))


def _file_and_position_columns() -> list[Column]:
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("number")
    )
    return [col("_metadata.file_path").alias("file"), position.alias("place")]


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _non_empty_lines(df: DataFrame) -> DataFrame:
    line = col("value")
    return df.filter(~line.isin("", "\r")).select(
        *_file_and_position_columns(), _strip_carriage_return(line).alias("line")
    )


def _with_fields(lines: DataFrame, width: int, options: dict[str, str]) -> DataFrame:
    """Parse the first ``width`` fields of each line into a ``fields`` array column."""

    def replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text
        )

    line = col("line")
    escapes = list(_SENTINEL_ESCAPES.items())
    unescapes = [pair[::-1] for pair in reversed(escapes)]
    has_sentinel = line.contains(_LINE_END_SENTINEL)
    record = from_csv(
        when(has_sentinel, replace_all(line, escapes)).otherwise(line),
        _positional_schema(width),
        options,
    )
    parsed = with_columns_once(
        lines, is_swapped=has_sentinel, record=record
    ).withColumn("fields", array("record.*"))
    unescaped = transform("fields", lambda field: replace_all(field, unescapes))
    return parsed.withColumn(
        "fields", when(col("is_swapped"), unescaped).otherwise(col("fields"))
    )


def _non_empty_records(scan: DataFrame) -> DataFrame:
    """Return the ``fields`` of non-empty records, stripping the leading BOM and trailing CR that Spark leaves in."""
    fields = col("fields")
    without_bom = array(regexp_replace(scan[0], r"^\uFEFF", ""), *scan.columns[1:])
    records = scan.select(*_file_and_position_columns(), without_bom.alias("fields"))
    last_field = nullif(
        _strip_carriage_return(try_element_at(fields, lit(-1))), lit("")
    )
    return (
        with_columns_once(records, filled=_trim_trailing_empty_fields(fields))
        .select("file", "place", col("filled").alias("fields"))
        .filter((fields != lit([""])) & (fields != lit(["\r"])))
        .withColumn(
            "fields",
            array_append(
                F.slice(fields, 1, greatest(size(fields) - 1, lit(0))), last_field
            ),
        )
    )


def _profile_files(lines: DataFrame) -> DataFrame:
    """Compute each file's header, record count and width estimates, and flag multiline files.

    A quoted line break needs both an opening and a closing line, so a single unmatched quote does not count.
    """

    def count_occurrences(text: Column, char: str) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(char)))

    line, stripped = col("line"), col("bare")
    # Doubled quotes do not change the quoting state, so strip them and run the regex only where quotes remain.
    lines = with_columns_once(
        lines, bare=when(line.contains('"'), replace(line, lit('""'))).otherwise("")
    )
    prefixed = concat(lit('"'), stripped)
    quote_flags = {
        "has_odd_quotes": count_occurrences(stripped, '"') % 2 == 1,
        "ends_in_quotes": stripped.contains('"')
        & stripped.rlike(_UNCLOSED_QUOTE_PATTERN),
        "stays_in_quotes": line.contains('"')
        & (~stripped.contains('"') | prefixed.rlike(_UNCLOSED_QUOTE_PATTERN)),
    }
    lines = with_columns_once(lines, **quote_flags)
    has_odd_quotes, ends_in_quotes, stays_in_quotes = map(col, quote_flags)
    # Including collect_set makes Spark use hash aggregation instead of sorting all the lines.
    has_unclosed_quote = array_contains(collect_set(ends_in_quotes), True)
    n_commas = count_occurrences(line, ",")
    # A multiline record's delimiters can only be on its first line, its last line, or a line in between that
    # closes one quoted field and opens another.
    may_span_lines = has_odd_quotes | ends_in_quotes | stays_in_quotes
    return lines.groupBy("file").agg(
        F.max(
            when(octet_length(line) >= _DEFAULT_MAX_FIELDS, n_commas).otherwise(0)
        ).alias("widest_line"),
        F.sum(when(may_span_lines, n_commas).otherwise(0)).alias("n_spanning_commas"),
        min_by("line", "place").alias("header_line"),
        arrow_udf(_parse_header_names, "array<string>")(min_by("line", "place")).alias(
            "headers"
        ),
        (count("*") - 1).alias("n_records"),
        (has_unclosed_quote & (count_if(has_odd_quotes | ends_in_quotes) > 1)).alias(
            "is_multi_line"
        ),
    )


def _parse_header_names(lines: pa.Array) -> pa.Array:
    """Parse headers in Python, because Spark's parser needs a field count that is not known yet."""
    csv.field_size_limit(2**31 - 1)
    return pa.array(
        [next(csv.reader(io.StringIO(line, newline=""))) for line in lines.to_pylist()]
    )


def _overview(files: DataFrame) -> Row:
    """Aggregate the file profiles into the statistics needed to plan the read."""
    is_valid = size(_missing_headers()) == 0
    multiline_width = least("n_spanning_commas", lit(_MAX_MULTILINE_FIELDS))
    return (
        files.withColumn("layout", _header_layout())
        .agg(
            coalesce(
                F.max(when(is_valid, size("headers"))), lit(len(EXPORT_COLUMNS))
            ).alias("width"),
            mode("layout").alias("commonest"),
            (F.min("layout") != F.max("layout")).alias("layouts_differ"),
            F.min(
                when(~is_valid, struct("file", _missing_headers().alias("missing")))
            ).alias("lacking"),
            F.min(extract_export_date(col("file"))).alias("first_export_date"),
            count_if("is_multi_line").alias("n_multi_line"),
            zeroifnull(F.max("widest_line")).alias("widest_line"),
            F.max(greatest("widest_line", multiline_width)).alias("widest_record"),
        )
        .first()
    )


def _positional_schema(width: int) -> str:
    return ", ".join(f"field_{index} string" for index in range(width))


def _trim_trailing_empty_fields(fields: Column) -> Column:
    positions = transform(
        fields, lambda field, index: when(field.isNotNull(), index + 1).otherwise(0)
    )
    return F.slice(fields, 1, array_max(positions))


def _header_layout() -> Column:
    """Build a struct of a file's header line, width and export column positions.

    An absent column has position -1. The positions array is empty if a required column is missing.
    """
    positions = array(
        *(array_position("headers", header) - 1 for header in EXPORT_COLUMNS)
    )
    validated = when(size(_missing_headers()) == 0, positions).otherwise(array())
    return struct(
        "header_line",
        size("headers").alias("width"),
        validated.cast("array<int>").alias("positions"),
    )


def _missing_headers() -> Column:
    return array_except(lit(list(REQUIRED_HEADERS)), "headers")


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
