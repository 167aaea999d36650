"""Shared CSV parser that reads files of any size in parallel without shuffling their text.

A file is an optional byte order mark, a header and records. Commas separate fields, LF or CRLF ends
a record, and empty lines are skipped. A field that starts with a quote may contain commas, line
breaks and doubled quotes; any other quote is a literal character, as is a backslash.

Spark's CSV reader cannot split a file with multiline values, applies one header to all files and
cannot detect an extra empty field. Instead, lines are read as text and grouped into *chunks* of
bounded size (``piece`` in column names). Statistics are computed for both possible start states of
each chunk, inside or outside quotes. A running sum over those statistics then gives the chunk's
actual start state and the number of its first record.

The files are read once. Chunks are persisted as Parquet alongside their statistics, so headers,
quote states, record counts and the remainders of records that cross a chunk boundary are computed
in one pass that does not read the text. Only records with long continuations need a second pass.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.operators.skew import broadcast_if_small
from listingflow.sources.storage import SPLIT_BYTES
from listingflow.workspace import checkpoint, keep_as_parquet

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

PIECE_BYTES = 1024**2

# Maximum size of a record continuation stored in a chunk's statistics.
_CONTINUATION_BYTES = 4096

# File extensions that Spark decompresses automatically.
COMPRESSIONS = ("gz", "bz2")

_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"(?:[^"]++|"")*+")?+{_UNQUOTED_PATTERN}'
_PARTIAL_FIELD_PATTERN = rf'(?:"(?:[^"]++|"")*+"?+)?+{_UNQUOTED_PATTERN}'
_RECORD_PATTERN = (
    rf"({_PARTIAL_FIELD_PATTERN}(?:,{_PARTIAL_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)

_CHUNK_SCHEMA = (
    "path string, length bigint, modified bigint, block bigint, piece bigint, "
    "is_whole_file boolean, text binary"
)


def read_lines(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read files as lines, with each file's ``path``, ``length`` and ``modified`` time.

    Filters on those three columns are pushed down, so non-matching files are never opened.
    """
    text_df = spark.read.text(path, lineSep="\n", **options)
    total_bytes = int(
        str(text_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    )
    lines = text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("length"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_block_length").alias("block_length"),
        F.col("value").cast("binary").alias("line"),
    )
    # Coalesce because Spark defaults to at most 32 files per task, however small they are.
    return lines.coalesce(
        spark.sparkContext.defaultParallelism + total_bytes // SPLIT_BYTES
    )


def is_compressed(col_name: str) -> Column:
    """Return whether the path or file name in a column has a compressed file extension."""
    return F.lower(F.substring_index(col_name, ".", -1)).isin(*COMPRESSIONS)


class CsvFiles(NamedTuple):
    """Parsed CSV chunks (``pieces``) and a per-file ``summary``.

    The summary has the columns ``path``, ``header`` and ``record_count``.

    Each chunk has its file's ``header``, the complete ``records`` that start in it, and the number
    of its ``first_record``; the header is record 0. Its ``text`` starts at ``first_line``. Empty or
    duplicate header names are suffixed with ``_c`` and their zero-based position.
    """

    pieces: DataFrame
    summary: DataFrame


def read_files(
    lines: DataFrame, keep: Callable[[DataFrame], DataFrame] = keep_as_parquet
) -> CsvFiles:
    """Parse :func:`read_lines` output, using ``keep`` to persist its text in the shared folder."""
    lines_df = lines.withColumn("modified", F.unix_micros("modified"))
    raw_df = lines_df.mapInArrow(
        partial(_build_chunk_batches, PIECE_BYTES), _CHUNK_SCHEMA
    ).withColumns(
        {
            "modified": F.timestamp_micros("modified"),
            "text": F.col("text").cast("string"),
        }
    )
    persisted_df = keep(_with_chunk_stats(raw_df))
    states_df = checkpoint(_compute_start_states(persisted_df))
    num_partial, num_unresolved = states_df.agg(
        F.count_if(~F.col("is_whole_file")), F.count_if("runs_far")
    ).first()
    if num_unresolved:
        states_df = checkpoint(_resolve_continuations(states_df, persisted_df))
    if num_partial:
        chunks_df = _reassemble_records(
            persisted_df, states_df.where("NOT is_whole_file")
        )
    else:
        files_df = persisted_df.withColumns(
            _whole_file_start_state() | {"header": _names(F.col("opening"))}
        )
        chunks_df = _with_fragments(files_df).withColumnRenamed("fragments", "records")
    chunk_cols = ("first_line", "text", "header", "first_record", "records")
    return CsvFiles(
        chunks_df.select("path", "length", "modified", *chunk_cols),
        _file_summary(states_df),
    )


def split_records(
    chunks_df: DataFrame, col_names: Sequence[str], *extra_cols: Column | str
) -> DataFrame:
    """Return one row per record, with its ``record_no`` and the ``values`` of ``col_names``.

    Columns are matched by exact header name, and missing ones are null. A record with more fields
    than its header is malformed, and its raw text is returned in ``overlong_record``.
    """
    positions = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in col_names)
    )
    layout_cols = positions.alias("places"), F.size("header").alias("width")
    projected_df = chunks_df.select(
        *extra_cols, *layout_cols, "first_record", "records"
    )
    # With a non-outer explode, Spark would split the text twice more just to check it has records.
    records_df = projected_df.select(
        "*", F.posexplode_outer("records").alias("index", "record")
    )
    record_no = F.col("first_record") + F.col("index")
    parsed_df = records_df.where(record_no > 0).withColumn(
        "fields", _fields(F.col("record"))
    )
    return parsed_df.select(
        *projected_df.columns[: len(extra_cols)],
        record_no.cast("bigint").alias("record_no"),
        F.transform("places", lambda pos: F.get("fields", pos)).alias("values"),
        F.when(F.size("fields") > F.col("width"), F.col("record")).alias(
            "overlong_record"
        ),
    )


def files_to_chunks(files_df: DataFrame) -> DataFrame:
    """Convert each file in the ``content`` column to a single chunk for :func:`split_records`."""
    without_bom = F.regexp_replace("content", rf"\A{BYTE_ORDER_MARK}", "")
    chunk_cols = {
        "records": _split_fragments(without_bom, F.lit(False)),
        "first_record": F.lit(0),
    }
    return files_df.withColumns(chunk_cols).withColumn(
        "header", _parse_header(without_bom)
    )


def _parse_header(text: Column) -> Column:
    first_record = F.regexp_extract(text, rf"\A(?:\r?\n)*+{_RECORD_PATTERN}", 1)
    return _fields(F.nullif(first_record, F.lit("")))


def _names(header: Column) -> Column:
    """Parse a header record into unique column names."""

    def make_unique(name: Column, pos: Column) -> Column:
        is_first = (name != "") & (F.array_position(_fields(header), name) > pos)
        return F.when(is_first, name).otherwise(F.format_string("%s_c%d", name, pos))

    return F.transform(_fields(header), make_unique)


def _fields(record: Column) -> Column:
    """Split a record into unquoted field values."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), inner).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.transform(raw_fields, unquote)


def _iter_block_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, bytes]]:
    """Yield the metadata and newline-terminated lines of each file block in each batch."""
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_pylist()
            for name in ("path", "block")
        )
        for start, end in pairwise(sorted({0}.union(*run_ends))):
            [block] = batch.drop_columns("line")[start : start + 1].to_pylist()
            yield block, b"\n".join(
                [*batch["line"][start:end].to_numpy(zero_copy_only=False), b""]
            )


def _iter_chunks(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for block, segments in groupby(_iter_block_lines(batches), itemgetter(0)):
        metadata = {
            name: value for name, value in block.items() if name != "block_length"
        }
        chunk_index, text = 0, b""
        for _, segment in segments:
            if len(text) >= size:
                yield {
                    **metadata,
                    "piece": chunk_index,
                    "is_whole_file": False,
                    "text": text,
                }
                chunk_index, text = chunk_index + 1, b""
            text += segment
        is_whole_file = chunk_index == 0 and block["block_length"] == block["length"]
        yield {
            **metadata,
            "piece": chunk_index,
            "is_whole_file": is_whole_file,
            "text": text,
        }


def _build_chunk_batches(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist([chunk]) for chunk in _iter_chunks(size, batches)
    )


def _lacks_trailing_newline(bytes_with_newlines: Column) -> Column:
    """Infer from a file's length whether it lacks a trailing LF.

    The line reader strips both the final LF and the byte order mark, so the text cannot show this.
    Compressed files are assumed to end with an LF, which matters only if the last byte is a CR.
    """
    return (F.col("length") + 1 - bytes_with_newlines).isin(0, 3) & ~is_compressed(
        "path"
    )


def _split_fragments(text: Column, quoted: Column) -> Column:
    """Split text into records, prepending a quote if ``quoted``. The last may be incomplete."""
    prefixed = F.when(quoted, F.concat(F.lit('"'), text)).otherwise(text)
    return F.array_remove(F.regexp_extract_all(prefixed, F.lit(_RECORD_PATTERN), 1), "")


def _original_text() -> Column:
    text = F.col("text")
    return F.when(F.col("cut_short"), F.left(text, F.length(text) - 1)).otherwise(text)


def _with_fragments(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.withColumn(
        "fragments", _split_fragments(_original_text(), F.col("quoted"))
    )


def _continuation(fragments_col: str) -> Column:
    """Return the text that continues an earlier record in a chunk that starts inside quotes."""
    return F.substr(F.get(fragments_col, 0), F.lit(2))


def _with_chunk_stats(chunks_df: DataFrame) -> DataFrame:
    """Add each chunk's ``piece_id``, size and first record (``opening``).

    For each start state, ``outside`` or ``inside`` quotes, add whether the chunk would end inside
    quotes and how many records would start in it (``begun_*``). For ``inside``, also add the
    ``continuation`` if it is short and followed by another record, which ensures that the file's
    trailing newline cannot affect it.
    """
    text = F.col("text")
    parses = {
        "outside": _split_fragments(text, F.lit(False)),
        "inside": F.when(~F.col("is_whole_file"), _split_fragments(text, F.lit(True))),
    }
    is_short = (F.size("inside") > 1) & (
        F.octet_length(F.get("inside", 0)) <= _CONTINUATION_BYTES
    )
    stats = {
        "piece_id": F.monotonically_increasing_id(),
        "bytes": F.octet_length(text),
        "lines": F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))),
        "opening": F.get("outside", 0),
        "continuation": F.when(is_short, _continuation("inside")),
        "ends_with_lone_cr": text.endswith("\n\r\n") | (text == "\r\n"),
        **{
            f"begun_{name}": F.size(name) - num_continued
            for num_continued, name in enumerate(parses)
        },
        # A record retains its trailing newline only if it is still inside quotes.
        **{
            n: F.try_element_at(n, F.lit(-1)).endswith("\n").eqNullSafe(True)
            for n in parses
        },
    }
    return chunks_df.withColumns(parses).withColumns(stats)


def _select_by_quote_state(prefix: str = "") -> Column:
    return F.when(F.col("quoted"), F.col(f"{prefix}inside")).otherwise(
        F.col(f"{prefix}outside")
    )


def _last_record_number() -> Column:
    """Return the number of the last record started by a chunk's end. A lone CR can be a record."""
    lone_cr = (
        F.col("cut_short") & F.col("ends_with_lone_cr") & ~_select_by_quote_state()
    )
    return (
        F.col("first_record")
        + _select_by_quote_state("begun_")
        + lone_cr.cast("int")
        - 1
    ).cast("bigint")


def _compute_start_states(chunks_df: DataFrame) -> DataFrame:
    """Compute whether each chunk starts inside quotes, and its record and line offsets.

    Only the chunk where a file's header starts keeps its ``opening``. A chunk that ends inside
    quotes gets the remainder of its last record in ``rest``, unless the next chunk is flagged
    ``runs_far``.
    """
    file_window = Window.partitionBy("path").orderBy("block", "piece")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    outside = F.col("outside")
    inside = F.col("inside")
    # A chunk preserves the quote state, flips it, or resets it regardless of the start state.
    reset_state = F.when(outside == inside, outside.cast("int") + F.col("flips"))
    flip_count = F.zeroifnull(
        F.last(reset_state, ignorenulls=True).over(preceding)
    ) + F.col("flips")
    is_last = F.lead("piece").over(file_window).isNull()
    position_cols = {
        "first_record": F.zeroifnull(
            F.sum(_select_by_quote_state("begun_")).over(preceding)
        ),
        "first_line": F.zeroifnull(F.sum("lines").over(preceding)),
        "cut_short": is_last
        & _lacks_trailing_newline(F.sum("bytes").over(file_window)),
    }
    record_cols = {
        "opening": F.when(F.col("first_record") == 0, F.col("opening")),
        "rest": F.lead(F.when(F.col("quoted"), F.col("continuation"))).over(
            file_window
        ),
        "runs_far": F.col("quoted") & F.isnull("continuation"),
        "last_record": _last_record_number(),
        "record_count": F.max(_last_record_number()).over(Window.partitionBy("path")),
    }
    return (
        chunks_df.withColumn("flips", F.count_if(outside & ~inside).over(preceding))
        .withColumn("quoted", flip_count % 2 == 1)
        .withColumns(position_cols)
        .withColumns(record_cols)
        .select(
            "piece_id", "path", "is_whole_file", "quoted", *position_cols, *record_cols
        )
    )


def _whole_file_start_state() -> dict[str, Column]:
    start_state = {
        "quoted": F.lit(False),
        "first_record": F.lit(0),
        "first_line": F.lit(0),
    }
    return start_state | {"cut_short": _lacks_trailing_newline(F.col("bytes"))}


def _with_start_states(chunks_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Join each chunk to its start state and ``rest``, defaulting to the whole-file start state."""
    defaults = _whole_file_start_state()
    lookup_df = broadcast_if_small(states_df.select("piece_id", *defaults, "rest"))
    filled_cols = {name: F.coalesce(name, value) for name, value in defaults.items()}
    return chunks_df.join(lookup_df, "piece_id", "left").withColumns(filled_cols)


def _resolve_continuations(states_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
    """Fill in ``rest`` for every split record, however many chunks it spans."""
    quoted_df = _with_fragments(
        _with_start_states(chunks_df, states_df.where("quoted")).where("quoted")
    )
    fragment = F.struct("block", "piece", _continuation("fragments").alias("text"))
    remainders_df = quoted_df.groupBy(
        "path", (F.col("first_record") - 1).alias("last_record")
    ).agg(F.concat_ws("", F.sort_array(F.collect_list(fragment))["text"]).alias("rest"))
    starts_in_chunk = F.col("last_record") >= F.col("first_record")
    joined_df = states_df.drop("rest").join(
        remainders_df, ["path", "last_record"], "left"
    )
    return joined_df.withColumn("rest", F.when(starts_in_chunk, F.col("rest")))


def _file_summary(states_df: DataFrame) -> DataFrame:
    header = F.concat_ws(
        "", "opening", F.when(F.col("last_record") == 0, F.col("rest"))
    )
    headers_df = states_df.dropna(subset="opening").withColumn("header", header)
    return headers_df.select(
        "path", _names(F.col("header")).alias("header"), "record_count"
    )


def _reassemble_records(chunks_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Add the header and complete records to all chunks, given the states of multi-chunk files."""
    headers_df = broadcast_if_small(_file_summary(states_df).drop("record_count"))
    header = F.when(F.col("is_whole_file"), _names(F.col("opening"))).otherwise(
        F.col("header")
    )
    started_records = F.slice(
        "fragments", 1 + F.col("quoted").cast("int"), F.size("fragments")
    )

    def append_remainder(record: Column, index: Column) -> Column:
        return F.concat_ws(
            "", record, F.when(index == F.size("begun") - 1, F.col("rest"))
        )

    return (
        _with_fragments(
            _with_start_states(chunks_df, states_df).join(headers_df, "path", "left")
        )
        .withColumns({"header": header, "begun": started_records})
        .withColumn("records", F.transform("begun", append_remainder))
    )
