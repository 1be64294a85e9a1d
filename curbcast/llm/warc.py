"""Write and read deterministic, sharded web archives (WARC).

The same pages produce byte-identical files regardless of input partitioning or cluster. Spark's
range partitioning relies on sampling, so range boundaries are computed from exact cumulative sizes
instead. Record ids are derived from the content, and nothing depends on the system clock.

Deduplication compares only digests, so payloads are shuffled once.
"""

import gzip
import io
from collections.abc import Iterator
from functools import partial
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    length,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from curbcast.llm import commits
from curbcast.llm import warc_records as records
from curbcast.llm.batches import (
    SLICE_BYTES,
    Batches,
    group_batches_by_key,
    split_batches,
)
from curbcast.llm.staging import Store, scratch, stored, with_offsets
from curbcast.llm.texts import sanitise_text

# One boundary page id per range is collected to the driver and sent to the tasks.
MAX_RANGES = 2**20

_HEADER_BYTES = 512
_MIN_PAGE_ID = -(2**63)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    file_bytes: int = 128 * 2**20,
    range_bytes: int = 512 * 2**20,
    min_ranges: int = 32,
) -> DataFrame:
    """Archive rows of ``page_id``, ``url`` and ``html`` in a new folder; return its manifest.

    Records are sorted by page id, in at least ``min_ranges`` ranges of at most about
    ``range_bytes``. Each range is written by one task, which rolls over to a new file before the
    compressed size would exceed ``file_bytes``. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a response and the rest as revisits.

    A null ``html`` becomes an empty payload, and a null ``url`` becomes ``about:blank``. A page
    that exceeds the file size limit gets its own file. A page with a null id is always a response.
    Rows with duplicate ids are all written, ordered by digest and URL. Other columns are ignored,
    and empty input produces no files.
    """
    uri = commits.unused_folder_uri(pages.sparkSession, path)
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        sanitise_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))

    with scratch(pages.sparkSession) as store:
        sizes = store(pages.withColumn("bytes", length("payload")).drop("payload"))
        n_ranges, range_id = _plan_range_partitions(sizes, range_bytes, min_ranges)
        duplicates = _find_duplicate_payloads(
            sizes.where(col("bytes") >= min_revisit_bytes), store
        )

        # Shuffle each duplicate's reference to its original along with the pages to avoid a join.
        page_window = Window.partitionBy("range", "page_id", "digest")
        sorted_pages = (
            pages.unionByName(duplicates, allowMissingColumns=True)
            .withColumn("range", range_id)
            .repartitionById(n_ranges, "range")
            .sortWithinPartitions("range", "page_id", "digest", "url")
            .withColumn("original", F.max("original").over(page_window))
            .where(col("payload").isNotNull())
            .sortWithinPartitions("range", "page_id", "digest", "url")
        )
        write = partial(_write, uri=uri, date=date, file_bytes=file_bytes)
        staged_files = sorted_pages.mapInArrow(
            write, f"{commits.STAGED_FILE_COLUMNS}, n_records long"
        )
        return commits.commit(staged_files, path)


def read_warc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Read response and revisit records from a committed folder, verifying lengths and digests.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. A revisit has a null
    ``payload``, and ``refers_to_record`` is the ``record_id`` of the response that contains it.
    """
    files = commits.read_manifest(spark, path).select("file")
    read = partial(
        _read_warc_batches,
        uri=commits.folder_uri(spark, path),
        with_payloads=with_payloads,
    )
    return files.repartition(max(files.count(), 1)).mapInArrow(
        read, from_arrow_schema(_RECORDS_SCHEMA)
    )


def resolve_revisits(archive: DataFrame) -> DataFrame:
    """Join each revisit to its response to add its ``payload`` and page id (``refers_to``)."""
    archive = stored(archive)
    responses = archive.where("record_type = 'response'")
    originals = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        "payload",
    )
    revisits = archive.where("record_type = 'revisit'").drop("payload")
    resolved = revisits.join(originals, "refers_to_record", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _plan_range_partitions(
    sizes: DataFrame, range_bytes: int, min_ranges: int
) -> tuple[int, Column]:
    """Return the number of size-balanced ranges and a column mapping ``page_id`` to its range."""
    weights = sizes.select("page_id", (col("bytes") + _HEADER_BYTES).alias("weight"))
    total_bytes = weights.agg(F.sum("weight")).first()[0] or 0
    target_bytes = (
        max(min(range_bytes, total_bytes // min_ranges), total_bytes // MAX_RANGES) + 1
    )
    offsets = with_offsets(weights, ["page_id", "weight"], "weight", "offset").dropna()
    range_starts = offsets.groupBy(expr(f"offset div {target_bytes}")).agg(
        F.min("page_id").alias("page_id")
    )
    boundaries = np.unique(range_starts.toArrow()["page_id"])[1:]

    @arrow_udf("int")
    def assign_range(page_ids: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(
            boundaries, page_ids.fill_null(_MIN_PAGE_ID), "right"
        )
        return pa.array(range_ids, pa.int32())

    return len(boundaries) + 1, assign_range("page_id")


def _find_duplicate_payloads(sizes: DataFrame, store: Store) -> DataFrame:
    """Return ``page_id``, ``digest`` and ``original`` for each page whose payload is not unique."""
    sizes = sizes.where(col("page_id").isNotNull())
    digest_groups = sizes.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    duplicate_digests = store(digest_groups.where("n > 1").drop("n"))
    return sizes.join(duplicate_digests, "digest").select(
        "page_id", "digest", "original"
    )


def _write(
    batches: Batches, uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    for (range_id,), range_batches in group_batches_by_key(
        split_batches(batches, "payload"), "range"
    ):
        file_names = (
            f"pages-{range_id:07}-{file_index:05}.warc.gz" for file_index in count()
        )
        staged_file = _open_warc_file(uri, next(file_names), date)
        n_records = 0
        for record in _build_page_records(range_batches, date):
            if n_records and staged_file.size + len(record) > file_bytes:
                yield staged_file.close(n_records=n_records)
                staged_file = _open_warc_file(uri, next(file_names), date)
                n_records = 0
            staged_file.write(record)
            n_records += 1
        yield staged_file.close(n_records=n_records)


def _open_warc_file(uri: str, name: str, date: str) -> commits.StagedFile:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": records.record_id(date, name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    staged_file = commits.StagedFile(uri, name)
    staged_file.write(
        records.build_compressed_record(fields, b"software: curbcast\r\n")
    )
    return staged_file


def _build_page_records(batches: Batches, date: str) -> Iterator[bytes]:
    def build_record_key(page: dict, digest: bytes) -> tuple:
        return date, page["page_id"], ascii(page["url"]), digest.hex()

    pages = (page for batch in batches for page in batch.to_pylist())
    for record_key, group in groupby(
        pages, lambda page: build_record_key(page, page["digest"])
    ):
        for occurrence, page in enumerate(group):
            record_id = response_id = records.record_id(*record_key, occurrence)
            if original := page["original"]:
                response_id = records.record_id(
                    *build_record_key(original, page["digest"]), 0
                )
            fields = {
                "WARC-Type": "response" if record_id == response_id else "revisit",
                "WARC-Record-ID": record_id,
                "WARC-Date": date,
                "WARC-Target-URI": records.target_uri(page["url"]),
                "WARC-Page-ID": page["page_id"],
                "WARC-Payload-Digest": f"sha256:{page['digest'].hex()}",
                "Content-Type": "application/http; msgtype=response",
            }
            block = records.build_http_header(len(page["payload"]))
            if record_id == response_id:
                block += page["payload"]
            else:
                fields |= {
                    "WARC-Profile": records.IDENTICAL_PAYLOAD_PROFILE,
                    "WARC-Refers-To": response_id,
                    "WARC-Refers-To-Target-URI": records.target_uri(original["url"]),
                    "WARC-Refers-To-Date": date,
                }
            yield records.build_compressed_record(fields, block)


def _read_warc_batches(
    batches: Batches, uri: str, with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    folder = commits.open_folder(uri)
    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        with folder.open_input_stream(name, compression=None) as raw, gzip.open(
            raw
        ) as stream:
            rows, buffered_bytes = [], 0
            for fields, block in records.read_records(stream):
                if fields["WARC-Type"] != "warcinfo":
                    rows.append(_parse_page_record(fields, block, with_payloads))
                    buffered_bytes += len(block) + _HEADER_BYTES
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _parse_page_record(
    fields: dict[str, str], block: bytes, with_payload: bool
) -> dict:
    http_message = io.BytesIO(block)
    http_message.readline()
    size = int(records.read_fields(http_message)["Content-Length"])
    digest = fields["WARC-Payload-Digest"]
    payload = http_message.read() if fields["WARC-Type"] == "response" else None
    if payload is not None and (len(payload), records.digest(payload)) != (
        size,
        digest,
    ):
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_bytes": size,
        "payload_digest": digest.removeprefix("sha256:"),
        "payload": payload if with_payload else None,
    }
