"""Split landing-area CSV files from any producer into records and validate them."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    from_csv,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    try_url_decode,
    url_decode,
    when,
    zeroifnull,
)

from rosterlake import schemas
from rosterlake.functions.csv_records import (
    DIALECT,
    ends_inside_quotes,
    field_count,
    reject_reason,
    split_records,
)
from rosterlake.functions.paths import LANDING_PREFIX, LANDING_SUFFIX
from rosterlake.operators.sequences import (
    NextValue,
    Ordering,
    PreviousValue,
    PrecedingSum,
    scan,
)
from rosterlake.sources.files import MAX_FILES_PER_BATCH, Folder
from rosterlake.sources.scratch import materialize

# Session config: files up to this size in bytes are split into records in a single task, avoiding a shuffle.
WHOLE_FILE_BYTES_SETTING = "spark.rosterlake.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 32 * 2**20

# Spark skips or cannot open paths matching this pattern, so it reads copies under the escaped prefix instead.
_UNREADABLE_PATH_PATTERN = r"/[_.]|:|\._COPYING_/"
_ESCAPED_PREFIX = "landing/escaped/"

# Reject reason for each line that follows an unclosed quote in a large file.
AFTER_UNCLOSED_QUOTE = "after_unclosed_quote"


def copy_to_escaped_paths(root: Folder) -> None:
    """Copy landing files whose paths Spark cannot read to escaped paths. Keeps originals and skips existing copies."""
    copied = set((root / _ESCAPED_PREFIX).create().walk())
    paths = (
        path
        for path in (root / LANDING_PREFIX).create().walk()
        if path.endswith(LANDING_SUFFIX)
    )
    escaped = {
        path: _escape_path(path)
        for path in paths
        if re.search(_UNREADABLE_PATH_PATTERN, f"/{path}")
    }
    pending = {
        LANDING_PREFIX + path: _ESCAPED_PREFIX + name
        for path, name in escaped.items()
        if name not in copied
    }
    root_uri = root.arrow_address()

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for source, target in zip(
                batch["source"].to_pylist(), batch["target"].to_pylist(), strict=True
            ):
                temp_path = f"{base_path}/{_ESCAPED_PREFIX}.{uuid.uuid4().hex}"
                file_system.copy_file(f"{base_path}/{source}", temp_path)
                file_system.create_dir(posixpath.dirname(f"{base_path}/{target}"))
                file_system.move(temp_path, f"{base_path}/{target}")
            yield batch

    if pending:
        pending_df = root.spark.createDataFrame(
            list(pending.items()), "source string, target string"
        )
        pending_df.mapInArrow(copy_files, pending_df.schema).write.format("noop").mode(
            "append"
        ).save()


def _escape_path(path: str) -> str:
    """Percent-encode the characters that make a path unreadable, plus ``%`` and ``+``, and append the suffix again."""
    return (
        re.sub(
            r"(?<![^/])[_.]|\.(?=_)|[:%+]", lambda match: f"%{ord(match[0]):02X}", path
        )
        + LANDING_SUFFIX
    )


def stream_text(root: Folder) -> DataFrame:
    """Stream the text of every landing file under ``root``. Each file is read once, within a single micro-batch.

    Files within the size limit yield validated records without the header. Larger files are read in parallel and yield
    physical lines with the offset of their ``block``. ``extract_records`` normalizes both to records. ``file_name``
    is relative to the root; for files copied by ``copy_to_escaped_paths``, it is the original name.
    """
    path_glob = (
        f"{root.path}/{{{LANDING_PREFIX.rstrip('/')},{_ESCAPED_PREFIX.rstrip('/')}}}"
    )
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": "*" + LANDING_SUFFIX,
        "maxFilesPerTrigger": MAX_FILES_PER_BATCH,
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        "maxFileAge": "36500d",
    }
    encoded_path = regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    absolute_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    path = substr(absolute_path, lit(len(root.absolute_path().rstrip("/")) + 2))
    escaped_path = substr(
        left(path, length(path) - len(LANDING_SUFFIX)), lit(len(_ESCAPED_PREFIX) + 1)
    )
    original_path = concat(lit(LANDING_PREFIX), try_url_decode(escaped_path))
    file_name = (
        when(path.startswith(_ESCAPED_PREFIX), original_path)
        .otherwise(path)
        .alias("file_name")
    )

    # Spark applies metadata filters before opening a file, so each file is read by only one branch.
    max_bytes = int(
        root.spark.conf.get(WHOLE_FILE_BYTES_SETTING, str(DEFAULT_WHOLE_FILE_BYTES))
    )
    is_large = col("_metadata.file_size") > max_bytes
    is_readable = ~path.rlike(_UNREADABLE_PATH_PATTERN)
    files_df = (
        root.spark.readStream.options(**options)
        .text(path_glob, wholetext=True)
        .filter(is_readable & ~is_large)
    )
    lines_df = (
        root.spark.readStream.options(**options)
        .text(path_glob, lineSep="\n")
        .filter(is_readable & is_large)
    )
    records_df = (
        files_df.select(file_name, split_records(col("value")).alias("records"))
        .withColumn("has_crlf", get("records", 0).endswith("\r\n"))
        .selectExpr(
            "file_name", "has_crlf", "posexplode_outer(records) AS (place, line_text)"
        )
        .withColumns(
            {
                "line_no": expr("bigint(place + 1)"),
                "line_text": _strip_trailing_char("\n"),
            }
        )
    )
    raw_df = lines_df.select(
        file_name,
        expr("value AS line_text"),
        expr("_metadata.file_block_start AS block"),
    )
    return _validate_data_records(records_df).unionByName(
        raw_df, allowMissingColumns=True
    )


def extract_records(batch_df: DataFrame) -> DataFrame:
    """Return the validated records of a ``stream_text`` micro-batch, without line endings or file headers."""
    df = batch_df.filter("block IS NULL").drop("block")
    lines_df = batch_df.filter("block IS NOT NULL")
    if lines_df.count():
        df = df.unionByName(
            materialize(
                _assemble_records(lines_df.select("file_name", "block", "line_text"))
            )
        )
    return df


def _strip_trailing_char(character: str) -> Column:
    text = col("line_text")
    return when(text.endswith(character), left(text, length(text) - 1)).otherwise(text)


def _validate_data_records(records_df: DataFrame) -> DataFrame:
    """Validate non-header records. A trailing CR is stripped only if the header ``has_crlf``; otherwise it is data."""
    text = when(col("has_crlf"), _strip_trailing_char("\r")).otherwise(col("line_text"))
    return validate_records(
        records_df.filter("line_no > 1").withColumn("line_text", text)
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble physical lines into numbered, validated records.

    Whether a line ends inside quotes may depend on whether it starts inside them. Each line therefore sets, preserves
    or toggles the quote state, and its starting state is the last one set with all intervening toggles applied.
    This is computed with running totals, so no single task has to read a large file sequentially.
    Lines from an unclosed quote onward are rejected individually, since they may make up most of the file.
    """
    order = Ordering(["file_name"], ["block", "place"], sliced_by="block")
    line = col("line_text")
    if_unquoted, if_quoted = (
        ends_inside_quotes(line, starts_inside=in_quotes) for in_quotes in (False, True)
    )
    df = lines_df.withColumns(
        {
            "place": monotonically_increasing_id(),
            "opens": if_unquoted,
            "stays": if_quoted,
        }
    )
    opens = col("opens")
    stays_open = col("stays")
    flips = col("flips")

    flips_df = scan(
        materialize(df), order, flips=PrecedingSum((opens & ~stays_open).cast("int"))
    )
    state_df = scan(
        flips_df,
        order,
        anchor=PreviousValue(when(opens == stays_open, opens.cast("int") + flips)),
    )
    starts_quoted = (zeroifnull("anchor") + flips) % 2 == 1
    ends_quoted = when(starts_quoted, stays_open).otherwise(opens)
    exprs = {
        "records_before": PrecedingSum((~ends_quoted).cast("int")),
        "ends": NextValue(when(~ends_quoted, True)),
    }
    numbered_df = scan(state_df, order, **exprs).withColumns(
        {
            "line_no": col("records_before") + 1,
            "is_closed": ~ends_quoted | col("ends").isNotNull(),
        }
    )
    reason = (
        when(starts_quoted, AFTER_UNCLOSED_QUOTE)
        .otherwise("bad_quoting")
        .alias("reason")
    )
    numbered_df = materialize(
        numbered_df.select(
            "file_name", "line_no", "block", "place", line, "is_closed", reason
        )
    )

    sorted_lines = sort_array(collect_list(struct("block", "place", line)))
    by_record = numbered_df.filter("is_closed").groupBy("file_name", "line_no")
    records = by_record.agg(
        array_join(sorted_lines["line_text"], "\n").alias("line_text")
    )
    # Safe to broadcast: a batch has at most MAX_FILES_PER_BATCH headers.
    headers = broadcast(
        records.filter("line_no = 1").select(
            "file_name", line.endswith("\r").alias("has_crlf")
        )
    )
    rejects = numbered_df.filter("NOT is_closed").select(
        "file_name", "line_no", "reason", line
    )
    return _validate_data_records(records.join(headers, "file_name")).unionByName(
        rejects, allowMissingColumns=True
    )


def validate_records(records_df: DataFrame) -> DataFrame:
    """Add each record's ``field_count`` and reject ``reason``, which is null for valid records."""
    counted_df = records_df.withColumn("field_count", field_count(col("line_text")))
    reason = reject_reason(col("field_count"), len(schemas.CSV_RECORD))
    return counted_df.select(
        "file_name", "line_no", reason.alias("reason"), "field_count", "line_text"
    )


def is_accepted() -> Column:
    """Return a predicate for records that passed validation. It never evaluates to null."""
    return col("field_count").eqNullSafe(len(schemas.CSV_RECORD))


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse well-formed records into the declared string columns, plus ``_file_name`` and ``_file_row``.

    Empty fields, quoted or not, become null. The first record after the header is row 1.
    """
    fields = from_csv("line_text", schemas.CSV_RECORD.simpleString(), DIALECT)
    parsed_df = records_df.select(fields.alias("fields"), "file_name", "line_no")
    return parsed_df.selectExpr(
        "fields.*", "file_name AS _file_name", "line_no - 1 AS _file_row"
    )


def restore_files(records_df: DataFrame, root: Folder) -> None:
    """Restore the original files from archived records (``file_name``, ``line_no``, ``line_text``).

    Spark writers generate their own file names, so tasks write through Arrow file systems instead. Each file is
    streamed to a hidden temporary path and renamed when complete, which makes task retries idempotent.
    Existing files are left unchanged.
    """
    root_uri = root.arrow_address()

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            name_runs = pc.run_end_encode(batch["file_name"])
            start = 0
            for name, end in zip(
                name_runs.values.to_pylist(),
                name_runs.run_ends.to_pylist(),
                strict=True,
            ):
                yield name, b"".join(batch["content"][start:end].to_pylist())
                start = end

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for name, chunks in groupby(
            iter_file_chunks(batches), key=lambda chunk: chunk[0]
        ):
            if name.startswith("/") or ".." in name.split("/"):
                raise ValueError(
                    f"the file name {name!r} points outside the landing area"
                )
            target = f"{base_path}/{name}"
            if file_system.get_file_info(target).type != FileType.NotFound:
                continue
            temp_path = posixpath.join(
                posixpath.dirname(target), f".{uuid.uuid4().hex}"
            )
            file_system.create_dir(posixpath.dirname(target))
            with file_system.open_output_stream(temp_path, compression=None) as output:
                for _, content in chunks:
                    output.write(content)
            file_system.move(temp_path, target)
            yield pa.record_batch({"file_name": [name]})

    content = concat("line_text", lit("\n")).cast("binary").alias("content")
    sorted_df = records_df.repartition("file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    written_df = sorted_df.select("file_name", content).mapInArrow(
        write_files, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()
