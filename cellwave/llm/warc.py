"""Derive metadata and plain-text records from the responses in WARC archives.

Both record types reference the source response by id, and the metadata preserves all its headers
and digests. New record ids are derived deterministically from the response, so task retries write
identical bytes. Archives are read record by record in the scan task, with no shuffle.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cellwave.llm.batches import SLICE_BYTES, Batches, map_text_batches
from cellwave.llm.markup import parse_page, parse_attributes
from cellwave.llm.warc_format import (
    RECORD_DELIMITER,
    RECORD_END,
    Message,
    verify_digest,
    compute_digest,
    get_payload,
    read_records_from_chunks,
    read_records,
    parse_http_response,
    decode_payload,
    serialize_record,
)

_HEADER_COLUMNS = ("warc_type", "record_id", "refers_to", "target_uri", "date")
_DERIVED_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("position", pa.int64()),
        *(
            (name, pa.string())
            for name in (*_HEADER_COLUMNS, "block_digest", "source_payload_digest")
        ),
        ("source_intact", pa.bool_()),
        ("error", pa.string()),
        ("record", pa.binary()),
    ]
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as ``archive`` and ``content``, up to Spark's 2 GB limit."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.selectExpr("_metadata.file_path AS archive", "content")


def derive_records(archives: DataFrame) -> DataFrame:
    """Return one row per derived ``record``, with its response's ``archive`` and ``position``.

    Every response produces a metadata record. HTML and plain-text responses, even empty or very
    long ones, also produce a conversion record with all their visible text. ``source_intact``
    indicates whether the response's digests match, and is null if it has none. An unreadable body
    sets ``error`` on the metadata row, and archive corruption produces a row with only an
    ``error``. Other record types and null or empty ``content`` are skipped. Duplicate responses
    produce duplicate records. Other columns are ignored, and empty input returns an empty result.
    """

    def derive_partition(batches: Batches) -> Batches:
        return _derive_batches(
            (name, read_records(content)) for name, content in _iter_archives(batches)
        )

    files = archives.selectExpr(
        "string(archive) AS archive", "binary(content) AS content"
    )
    return map_text_batches(files, derive_partition, from_arrow_schema(_DERIVED_SCHEMA))


def derive_records_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Like ``derive_records``, but read files under ``path``, with no size limit on gzipped files.

    Spark decompresses each ``.gz`` file sequentially in one task and streams it record by record.
    If decompression fails, the job fails with the file name. With
    ``spark.sql.files.ignoreCorruptFiles``, any records before the corruption are processed and
    followed by an ``error`` row.
    """

    def derive_partition(batches: Batches) -> Batches:
        files = groupby(_iter_archives(batches), itemgetter(0))
        return _derive_batches(
            (name, read_records_from_chunks(map(itemgetter(1), rows)))
            for name, rows in files
        )

    chunks = spark.read.text(
        path,
        lineSep=RECORD_DELIMITER.decode(),
        pathGlobFilter="*.gz",
        recursiveFileLookup=True,
    ).selectExpr("_metadata.file_path", "binary(value) AS piece")
    non_gz_files = read_archives(spark, path).where(
        "_metadata.file_name NOT LIKE '%.gz'"
    )
    return map_text_batches(
        chunks, derive_partition, from_arrow_schema(_DERIVED_SCHEMA)
    ).union(derive_records(non_gz_files))


def write_archives(
    derived_df: DataFrame, path: str, records_per_file: int = 50_000
) -> None:
    """Write the records to a new path as gzipped archives, partitioned by ``warc_type``.

    Spark's text writer passes bytes through unchanged and commits each task's files once.
    """
    trimmed_record = (
        f"string(substring(record, 1, length(record) - {len(RECORD_END)})) AS record"
    )
    records = derived_df.where("record IS NOT NULL").selectExpr(
        "warc_type", trimmed_record
    )
    writer = records.write.partitionBy("warc_type").option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, compression="gzip", lineSep=RECORD_END.decode())


def _iter_archives(batches: Batches) -> Iterator[tuple[str | None, bytes]]:
    for batch in batches:
        for name, content in zip(*batch.columns):
            yield name.as_py(), content.as_py() or b""


def _derive_batches(
    archives: Iterable[tuple[str | None, Iterator[Message | str]]],
) -> Batches:
    rows, batch_bytes = [], 0
    for name, records in archives:
        for position, record in enumerate(records):
            for row in _derive_from_response(record):
                rows.append(row | {"archive": name, "position": position})
                batch_bytes += len(row.get("record") or row["error"])
            if batch_bytes > SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _DERIVED_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _DERIVED_SCHEMA)


def _derive_from_response(source: Message | str) -> Iterator[dict]:
    if isinstance(source, str):
        yield {"error": source}
        return
    if (source.get("WARC-Type") or "").lower() != "response":
        return
    metadata, text = _extract_metadata_and_text(source)
    uri = source.get("WARC-Target-URI")
    date = source.get("WARC-Date")
    source_key = (
        f"{source.get('WARC-Record-ID')} {uri} {date} {metadata['block_digest']}"
    )
    common_fields = {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": uri,
        "date": date,
        "source_payload_digest": metadata.get("payload_digest"),
        "source_intact": metadata["intact"],
        "error": metadata.get("error"),
    }
    if text is not None:
        metadata["conversion"] = _make_record_id("conversion", source_key)
    block = json.dumps(metadata, separators=(",", ":")).encode()
    yield _build_record(
        "metadata", "application/json", block, source_key, common_fields
    )
    if text is not None:
        block = text.encode(errors="replace")
        yield _build_record(
            "conversion", "text/plain; charset=utf-8", block, source_key, common_fields
        )


def _extract_metadata_and_text(source: Message) -> tuple[dict, str | None]:
    """Return a response's metadata and its text (None if it has no text)."""
    block_digest, payload_digest = map(
        source.get, ("WARC-Block-Digest", "WARC-Payload-Digest")
    )
    metadata = {
        "warc_headers": source.fields,
        "block_digest": block_digest or compute_digest(source.body),
        "payload_digest": payload_digest,
    }
    digest_checks = {verify_digest(block_digest, source.body)}
    text = None
    try:
        status, response = parse_http_response(source.body)
        payload = get_payload(response)
        metadata |= {"status": status, "http_headers": response.fields}
        metadata["payload_digest"] = payload_digest or compute_digest(payload)
        # Many crawlers compute the digest over the raw body, with chunked encoding still applied.
        raw_body_matches = verify_digest(payload_digest, response.body)
        digest_checks.add(raw_body_matches or verify_digest(payload_digest, payload))
        media_type = (
            (response.get("Content-Type") or "").partition(";")[0].strip().lower()
        )
        if media_type == "text/plain":
            text = decode_payload(response)
        elif "html" in media_type or (
            not media_type and payload.lstrip().startswith(b"<")
        ):
            page = parse_page(decode_payload(response))
            links = (parse_attributes(anchor).get("href") for anchor in page.anchors)
            metadata |= {"title": page.title, "links": list(filter(None, links))}
            text = "\n".join(block.text for block in page.blocks)
    except ValueError as error:
        metadata["error"] = str(error)
    return metadata | {"intact": min(digest_checks - {None}, default=None)}, text


def _build_record(
    warc_type: str,
    content_type: str,
    block: bytes,
    source_key: str,
    common_fields: dict,
) -> dict:
    record_id = _make_record_id(warc_type, source_key)
    digest = compute_digest(block)
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": common_fields["refers_to"],
        "WARC-Target-URI": common_fields["target_uri"],
        "WARC-Date": common_fields["date"],
        "WARC-Block-Digest": digest,
        "WARC-Source-Payload-Digest": common_fields["source_payload_digest"],
        "Content-Type": content_type,
    }
    record_fields = {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": digest,
    }
    return common_fields | record_fields | {"record": serialize_record(headers, block)}


def _make_record_id(warc_type: str, source_key: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {source_key}').urn}>"
