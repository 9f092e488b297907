"""Write web pages to WARC archives and read archives of any size in parallel.

Tasks open the files through Arrow's file systems, so archives can be stored on a shared mount, HDFS
or any object store that Arrow supports.
"""

import base64
import hashlib
import math
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sha2,
    unhex,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand import filesystem
from cabstand.llm.batches import Batches, map_batches
from cabstand.llm.tables import working_tables
from cabstand.llm.warc_format import (
    ArchiveReader,
    CorruptArchiveError,
    Record,
    encode_gzip_member,
)
from cabstand.operators.joins import join_aggregate
from cabstand.scratch import working_folder

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
SPLIT_BYTES = 32 << 20

_MIN_SPLIT_BYTES = 1 << 18
_BATCH_BYTES = 4 << 20
_ROWS_PER_BATCH = 256
_GZIP_LEVEL = 4

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_RECORD_SCHEMA = (
    "file string, offset long, record_id string, record_type string, url string, "
    "refers_to string, headers map<string, string>, payload binary"
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    revisit_bytes: int = REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> list[str]:
    """Write one WARC record per page to ``folder`` and return the names of the new files.

    The input needs the columns ``page_id``, ``url`` and ``html``; others are ignored. Identical
    payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest ID becomes a
    response record and the others become revisit records that refer to it. The ID is stored in the
    ``Page-ID`` header. Files roll over once they reach ``archive_bytes``. Only files from
    successful tasks are moved into ``folder``.

    Null HTML is written as an empty payload, and a null ID or URL omits that header. A page without
    an ID is never the target of a revisit. Duplicate rows each produce a record, all of the same
    type. Pages are never split across records, and empty input produces no files.
    """
    spark = pages_df.sparkSession
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures_df = pages_df.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    with working_tables(spark) as materialize, working_folder(
        spark, folder
    ) as staging_dir:
        originals_df = materialize(
            captures_df.where(octet_length("payload") >= revisit_bytes)
            .groupBy("content")
            .agg(F.max("page_id").alias("original_id"), count("*").alias("copies"))
            .where("copies > 1")
        )
        records_df = captures_df.join(originals_df, "content", "left").drop(
            "content", "copies"
        )
        write_fn = partial(
            _write_files, _qualify_uri(spark, staging_dir), date, archive_bytes
        )
        file_names = [
            name
            for (name,) in map_batches(records_df, write_fn, "name string").collect()
        ]
        for name in file_names:
            filesystem.rename(spark, f"{staging_dir}/{name}", f"{folder}/{name}")
    return file_names


def read_archives(
    spark: SparkSession,
    path: str,
    split_bytes: int | None = None,
    report_damage: bool = False,
) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path`` (a file, directory or glob), one row per record.

    Files are divided into splits of ``split_bytes`` without an index. Each task scans its split for
    the gzip magic bytes, decodes candidates until it finds a record boundary, and then reads the
    records that start in the split. By default, splits are as large as possible while still using
    all cores, up to ``SPLIT_BYTES``.

    Each row has the record's ``file`` and ``offset``, a column for each main header, a ``headers``
    map keyed by lowercase name, and the ``payload``, which is empty for a revisit. An empty file or
    directory produces no rows.

    A corrupt file fails the job with the file name and offset. With ``report_damage``, reading
    continues and each corrupt byte range becomes a row with ``record_type`` "damaged" and the
    headers ``damage`` and ``damaged-bytes``. Errors less than 64 KB apart are reported as one range.
    """
    listing_df = spark.read.format("binaryFile").load(path, pathGlobFilter="*.warc.gz")
    files_df = listing_df.select(
        col("_metadata.file_path").alias("file"), "length"
    ).where("length > 0")
    n_files, total_bytes = files_df.agg(count("*"), zeroifnull(F.sum("length"))).first()
    bytes_per_core = max(
        total_bytes // spark.sparkContext.defaultParallelism, _MIN_SPLIT_BYTES
    )
    step = split_bytes or min(bytes_per_core, SPLIT_BYTES)
    split_starts = explode(sequence(lit(0).cast("long"), col("length") - 1, lit(step)))
    n_tasks = max(
        math.ceil(total_bytes / max(step, _MIN_SPLIT_BYTES)),
        min(n_files, total_bytes >> 20),
        1,
    )
    splits_df = files_df.select(
        "file", "length", split_starts.alias("start")
    ).repartition(n_tasks)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    return map_batches(
        splits_df, partial(_read_splits, step, report_damage, schema), _RECORD_SCHEMA
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it refers to, or with null if none matches.

    Pass ``payload`` to restore the pages, or smaller columns derived from it to reduce shuffle size.
    """
    responses_df = (
        records_df.where("record_type = 'response'")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(*(first(name).alias(name) for name in columns))
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = records_df.where(is_revisit).drop(*columns)
    resolved_df = join_aggregate(revisits_df, responses_df, "refers_to", "left")
    return records_df.where(~is_revisit).unionByName(resolved_df)


def _qualify_uri(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = filesystem.get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _get_arrow_fs_and_path(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI."""
    return FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe=string.punctuation)
    )


def _write_files(
    folder: str, date: str, archive_bytes: int, batches: Batches
) -> Batches:
    fs, base_path = _get_arrow_fs_and_path(folder)
    members = (
        _encode_page_record(date, **page)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
    )
    for first_member in members:
        file_name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(
            f"{base_path}/{file_name}", None, _BATCH_BYTES
        ) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                if stream.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"name": [file_name]})


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    return encode_gzip_member(headers, block, _GZIP_LEVEL)


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic ID, so a revisit can refer to a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _read_splits(
    step: int, report_damage: bool, schema: pa.Schema, batches: Batches
) -> Batches:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for record in _read_split_records(step, report_damage, **split):
            rows.append(_record_to_row(split["file"], record))
            buffered_bytes += len(record.block) + record.end - record.start
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _read_split_records(
    step: int, report_damage: bool, file: str, length: int, start: int
) -> Iterator[Record]:
    fs, path = _get_arrow_fs_and_path(file)
    with fs.open_input_file(path) as stream:
        reader = ArchiveReader(stream, length, report_damage)
        try:
            yield from reader.records(start, min(start + step, length))
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{file}: {error}") from error


def _record_to_row(file: str, record: Record) -> dict[str, object]:
    return {
        "file": file,
        "offset": record.start,
        "record_id": record.headers.get("warc-record-id"),
        "record_type": record.headers.get("warc-type"),
        "url": record.headers.get("warc-target-uri"),
        "refers_to": record.headers.get("warc-refers-to"),
        "headers": list(record.headers.items()),
        "payload": record.payload,
    }
