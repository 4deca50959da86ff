"""Read and write web archives (WARC 1.1) as a DataFrame of chunks.

Each record spans one or more rows, numbered by ``chunk_no``. A row holds a bounded slice of the payload in ``data``,
plus the payload's cumulative length and SHA-1. Reads and writes stream these rows, so no task has to buffer a
whole record. The last chunk carries the record's complete metadata, so retrieving it requires no shuffle.
"""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cindergrid.frames import is_broadcastable
from cindergrid.llm.batches import map_batches
from cindergrid.operators.skew import salted_join
from cindergrid.sources.storage import resolve_arrow_file_system
from cindergrid.workspace import checkpoint

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
MAX_HEADER_BYTES = 64 << 20
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps column names to WARC header fields. Fields prefixed with X- are specific to this library.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to_record": "WARC-Refers-To",
    "page_id": "X-Page-ID",
    "refers_to": "X-Refers-To-Page-ID",
}
CHUNK_SCHEMA = (
    "archive string, record_no bigint, record_type string, record_id string, date string, url string, "
    "refers_to_record string, page_id string, refers_to string, payload_bytes bigint, payload_digest string, "
    "chunk_no bigint, is_last boolean, data binary, bytes_so_far bigint, digest_so_far string"
)


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each page (``page_id``, ``url``, ``html``) to a chunked record with the UTF-8 HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes the
    response and the others become revisit records with no payload. Null IDs sort lowest, and tied rows are all
    responses. Null HTML gives an empty payload, a null URL is omitted, and URL control characters are percent-encoded.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payload_bytes = F.col("payload_bytes")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {
            "payload_bytes": F.length("payload").cast("bigint"),
            "payload_digest": F.sha1("payload"),
        }
    )
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")).alias(
        "date"
    )
    records = records.withColumn(
        "record_id",
        _record_id(F.to_json(F.struct("page_id", "url", "payload_digest", date))),
    )
    duplicates = checkpoint(
        records.where(payload_bytes >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("original"),
            F.count("*").alias("count"),
        )
        .where("count > 1")
    )
    if is_broadcastable(duplicates):
        records = records.join(
            F.broadcast(duplicates.drop("count")), "payload_digest", "left"
        )
    else:
        records = salted_join(
            records, duplicates.drop("count"), duplicates.drop("original"), "left"
        )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    stored_bytes = F.when(is_revisit, 0).otherwise(payload_bytes).cast("int")
    starts = F.sequence(
        F.lit(1), F.greatest(stored_bytes, F.lit(1)), F.lit(chunk_bytes)
    )
    chunks = F.transform(
        starts,
        lambda start: F.substring(
            "payload", start, F.least(stored_bytes, F.lit(chunk_bytes))
        ),
    )
    return records.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(is_revisit, F.col("original.record_id")).alias("refers_to_record"),
        F.when(is_revisit, F.col("original.page_id")).alias("refers_to"),
        *["record_id", date, "url", "page_id", "payload_bytes", "payload_digest"],
        F.posexplode(chunks).alias("chunk_no", "data"),
    )


def write_archives(
    chunks: DataFrame, output_dir: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Eagerly write response and revisit records to new files of about ``archive_bytes`` in ``output_dir``.

    A record's chunks must be consecutive within a partition, as produced by ``pages_to_chunks`` and ``read_chunks``.
    Each record is a separate gzip member. Returns a manifest of each ``archive`` and its ``size_bytes``. Only files
    in the manifest are valid, since a failed task may leave orphans. Existing files are never overwritten.
    """
    filesystem, root = resolve_arrow_file_system(chunks.sparkSession, output_dir)
    filesystem.create_dir(root)
    projected = chunks.select(
        *HEADER_FIELDS, "payload_bytes", "payload_digest", "chunk_no", "data"
    )
    write = partial(_write_partition, filesystem, root, archive_bytes)
    return checkpoint(
        map_batches(projected, write, "archive string, size_bytes bigint")
    )


def read_chunks(
    archives: DataFrame, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read each listed ``archive`` in ``input_dir``, plain or gzipped, into record chunks using one task per file.

    A record with no payload yields one empty chunk. Payloads exclude HTTP headers. ``payload_bytes`` and
    ``payload_digest`` are the values declared in the headers. A truncated or non-WARC file fails the job.
    """
    filesystem, root = resolve_arrow_file_system(archives.sparkSession, input_dir)
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    read = partial(
        _read_partition, filesystem, root, chunk_bytes, to_arrow_schema(schema)
    )
    chunks = (
        archives.select("archive")
        .repartition(max(archives.count(), 1))
        .mapInArrow(read, schema)
    )
    return chunks.withColumns(
        {name: F.col(name).try_cast("bigint") for name in ("page_id", "refers_to")}
    )


def chunks_to_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with its full payload length and digest and an ``is_intact`` flag.

    Length and digest are computed from the bytes read. Revisit records report those of the referenced payload.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    declared_digest = F.col("payload_digest")
    derived_columns = {
        "is_intact": is_revisit
        | declared_digest.isNull()
        | (declared_digest == F.col("digest_so_far")),
        "payload_bytes": F.when(is_revisit, F.col("payload_bytes")).otherwise(
            F.col("bytes_so_far")
        ),
        "payload_digest": F.when(is_revisit, declared_digest).otherwise(
            F.col("digest_so_far")
        ),
        "n_chunks": F.col("chunk_no") + 1,
    }
    records = chunks.where("is_last").withColumns(derived_columns)
    return records.drop("chunk_no", "is_last", "data", "bytes_so_far", "digest_so_far")


def _record_id(record_key: Column) -> Column:
    """Build a name-based UUID, so a revisit record can reference its response before either is written."""
    return F.regexp_replace(
        F.md5(record_key),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )


def _write_partition(
    files: fs.FileSystem, root: str, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        {**row, "data": data.as_buffer()}
        for batch in batches
        for row, data in zip(
            batch.drop_columns("data").to_pylist(), batch["data"], strict=True
        )
    )
    for archive_first_chunk in chunks:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(
            f"{root}/{filename}", compression=None, buffer_size=CHUNK_BYTES
        ) as file:
            for record_first_chunk in chain([archive_first_chunk], chunks):
                compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=31)
                for part in _serialise_record(record_first_chunk, chunks):
                    file.write(compressor.compress(part))
                file.write(compressor.flush())
                if (size := file.tell()) >= limit:
                    break
        yield pa.record_batch({"archive": [filename], "size_bytes": [size]})


def _serialise_record(
    first_chunk: dict, remaining_chunks: Iterator[dict]
) -> Iterator[bytes | pa.Buffer]:
    """Yield the bytes of the record starting at ``first_chunk``, consuming the rest from ``remaining_chunks``."""
    is_revisit = first_chunk["record_type"] == "revisit"
    size = first_chunk["payload_bytes"]
    digest = first_chunk["payload_digest"]
    remaining_bytes = 0 if is_revisit else size
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    fields = {
        **{field: first_chunk[column] for column, field in HEADER_FIELDS.items()},
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Payload-Digest": digest
        and f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + remaining_bytes,
    }
    yield _format_header("WARC/1.1", fields) + http_header
    for chunk_no, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            break
        yield chunk["data"]
        if not (remaining_bytes := remaining_bytes - len(chunk["data"])):
            yield b"\r\n\r\n"
            return
    raise ValueError(
        f"the chunks of record {first_chunk['record_id']} are incomplete or out of order"
    )


_PERCENT_ENCODING_TABLE = {code: f"%{code:02X}" for code in [*range(0x20), 0x7F]}


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(
        line if line.isprintable() else line.translate(_PERCENT_ENCODING_TABLE)
        for line in lines
    ).encode()


def _read_partition(
    files: fs.FileSystem,
    root: str,
    chunk_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for filename in batch["archive"].to_pylist():
            with io.BufferedReader(
                files.open_input_stream(f"{root}/{filename}"), CHUNK_BYTES
            ) as stream:
                for rows in _batch_chunks(
                    _iter_archive_chunks(filename, stream, chunk_bytes)
                ):
                    yield pa.RecordBatch.from_pylist(rows, schema)


def _batch_chunks(chunks: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for chunk in chunks:
        batch.append(chunk)
        if (
            batch_bytes := batch_bytes
            + len(chunk["data"])
            + len(chunk["url"] or "")
            + 1024
        ) >= BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _iter_archive_chunks(
    filename: str, stream: io.BufferedReader, chunk_bytes: int
) -> Iterator[dict]:
    for record_no in count():
        while (line := stream.readline(64)) in (b"\r\n", b"\n"):
            pass
        if not line:
            return
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"record {record_no} of {filename} doesn't start with a WARC version"
            )
        record, stored_bytes = _read_headers(stream)
        record |= {"archive": filename, "record_no": record_no}
        digest, bytes_read = hashlib.sha1(), 0
        for chunk_no in range(max(-(-stored_bytes // chunk_bytes), 1)):
            data = stream.read(read_size := min(chunk_bytes, stored_bytes - bytes_read))
            if len(data) < read_size:
                raise ValueError(f"{filename} is cut off in record {record_no}")
            digest.update(data)
            bytes_read += read_size
            progress = {
                "bytes_so_far": bytes_read,
                "digest_so_far": digest.hexdigest(),
                "is_last": bytes_read == stored_bytes,
            }
            yield {**record, **progress, "chunk_no": chunk_no, "data": data}


def _read_headers(stream: io.BufferedReader) -> tuple[dict, int]:
    """Parse a record's headers and return its column values and the number of payload bytes that follow."""
    warc_fields, _ = _read_fields(stream, MAX_HEADER_BYTES)
    if not warc_fields.get("content-length", "").isdecimal():
        raise ValueError("a record's header is cut off or lacks its length")
    remaining_bytes = int(warc_fields["content-length"])
    http_fields = {}
    if warc_fields.get("content-type", "").startswith("application/http"):
        http_fields, bytes_read = _read_fields(
            stream, min(remaining_bytes, MAX_HEADER_BYTES)
        )
        remaining_bytes -= bytes_read
    record = {
        column: warc_fields.get(field.lower())
        for column, field in HEADER_FIELDS.items()
    }
    declared_length = http_fields.get("content-length", "")
    size = (
        remaining_bytes
        if record["record_type"] != "revisit"
        else int(declared_length) if declared_length.isdecimal() else None
    )
    digest = _hex_sha1(warc_fields.get("warc-payload-digest", ""))
    return record | {"payload_bytes": size, "payload_digest": digest}, remaining_bytes


def _read_fields(stream: io.BufferedReader, limit: int) -> tuple[dict[str, str], int]:
    """Read up to a blank line or ``limit`` bytes. Return the fields keyed by lowercase name and the byte count."""
    fields, bytes_read = {}, 0
    while line := stream.readline(limit - bytes_read):
        bytes_read += len(line)
        if line in (b"\r\n", b"\n"):
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip(" \t\r\n")
    return fields, bytes_read


def _hex_sha1(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
