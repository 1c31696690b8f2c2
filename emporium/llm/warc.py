"""Writing web pages as dictionary-compressed WARC archives, and reading them back.

An archive is a series of Zstandard frames, one per record, so that any record
can be read alone.  All are compressed with one dictionary, trained on archived
records and stored in a skippable frame at the start of every file.

Pages with the same payload are stored once: the one with the largest page id
is a response record, the others are revisit records that refer to it and
carry the payload's digest and length only.

A page without content has an empty payload.  Rows that repeat the largest
page id of their payload are responses as well; a missing page id counts as
smaller than any other.  An empty table gives no archive and no records.

Each task attempt writes files of its own; those of the attempts that counted
are renamed into place at the end.  A task that runs again, or twice at once,
therefore neither loses records nor stores them twice.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A skippable frame with this number holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
#: The dictionary is trained on this many records, drawn from the whole table, and this much of each.
TRAINING_RECORDS, TRAINING_CHARS = 2_000, 8_000
#: Uncompressed record bytes after which a task starts another file.
FILE_BYTES = 1 << 30

_RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """(page_id, url, html) with ``refers_to``: the page that holds the same payload, null for that page itself.

    Payloads under ``smallest`` bytes are never revisits.
    """
    html = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", html.alias("payload"), F.sha2(html, 256).alias("same"))
    holders = rows.groupBy("same").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = F.when((F.col("page_id").isNull() | (F.col("page_id") < F.col("holder"))) & (F.length("payload") >= smallest), F.col("holder"))
    return rows.join(holders, "same", "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit without."""
    kind = "response" if refers_to is None else "revisit"
    block = b"" if refers_to is not None else b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"X-Payload-Length: {len(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    head += [f"WARC-Target-URI: {quote(url, safe=_URL_CHARACTERS)}"] if url is not None else []
    head += [f"X-Page-ID: {page_id}"] if page_id is not None else []
    head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
             f"WARC-Refers-To: {_record_id(refers_to)}", f"X-Refers-To-Page-ID: {refers_to}"] if refers_to is not None else []
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


#: Left as they are in a target URI; white space and the like are percent-encoded.
_URL_CHARACTERS = ":/?#[]@!$&'()*+,;=-._~%"


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def parse_record(data: bytes) -> tuple:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to) of a record, checking a response's payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    digest, length = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"])
    if fields["WARC-Type"] == "response":
        payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if len(payload) != length or payload_digest(payload) != digest:
            raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    page, refers, url = (fields.get(k) for k in ("X-Page-ID", "X-Refers-To-Page-ID", "WARC-Target-URI"))
    return (int(page) if page else None, url, length, digest,
            fields["WARC-Type"], int(refers) if refers else None)


def train_dictionary(pages: DataFrame, records: int = TRAINING_RECORDS) -> bytes:
    """A dictionary trained on records drawn evenly from the table; empty when there are too few to learn from."""
    # A sampled scan sends the driver a bounded number of rows, however many tasks there are.
    share = min(1.0, 1.2 * records / max(pages.count(), 1))
    drawn = (pages.select("page_id", "url", F.substring(F.col("html").cast("string"), 1, TRAINING_CHARS).alias("html"))
             .sample(fraction=share, seed=7).limit(records).collect())
    samples = [record(r.page_id, r.url, (r.html or "").encode(), None, "1970-01-01T00:00:00Z") for r in drawn]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds a folder, and the folder's path on it."""
    if folder.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(folder) if "://" in folder else (pafs.LocalFileSystem(), folder)


class _Archive:
    """An archive being written: its dictionary first, then one frame per record."""

    def __init__(self, folder: str, dictionary: bytes):
        files, root = _file_system(folder)
        self.name, self.bytes, self.records = uuid.uuid4().hex, 0, 0
        self.out = files.open_output_stream(f"{root}/{self.name}", compression=None)
        self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
        self.compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def add(self, data: bytes) -> None:
        self.out.write(self.compressor.compress(data))
        self.bytes, self.records = self.bytes + len(data), self.records + 1

    def close(self) -> tuple[int, str, int]:
        self.out.close()
        return TaskContext.get().partitionId(), self.name, self.records


def write_archives(pages: DataFrame, folder: str, smallest: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a record below ``folder``, which all executors share; returns the files (name, records)."""
    spark = pages.sparkSession
    dictionary = spark.sparkContext.broadcast(train_dictionary(pages))
    files, root = _file_system(folder)
    attempts = f"_attempts-{uuid.uuid4().hex}"
    files.create_dir(f"{root}/{attempts}", recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, done = None, []
        for batch in batches:
            for page_id, url, payload, refers_to in zip(batch.page_id, batch.url, batch.payload, batch.refers_to):
                archive = archive or _Archive(f"{folder}/{attempts}", dictionary.value)
                archive.add(record(_whole(page_id), url, payload, _whole(refers_to), date))
                if archive.bytes >= FILE_BYTES:
                    done.append(archive.close())
                    archive = None
        yield pd.DataFrame(done + ([archive.close()] if archive else []), columns=["part", "name", "records"])

    # As text, ids keep every digit and may be missing.
    rows = mark_revisits(pages, smallest)
    rows = rows.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    stored = []
    for number, file in enumerate(sorted(rows.mapInPandas(write, "part long, name string, records long").collect())):
        stored.append((f"part-{number:06d}.warc.zst", file.records))
        files.move(f"{root}/{attempts}/{file.name}", f"{root}/{stored[-1][0]}")
    files.delete_dir(f"{root}/{attempts}")
    return spark.createDataFrame(stored, "name string, records long")


def _whole(value: str | None) -> int | None:
    return int(value) if isinstance(value, str) else None


def read_records(path: str, folder: str) -> Iterator[bytes]:
    """The records of one archive, decompressed one at a time."""
    files, root = _file_system(folder)
    with files.open_input_stream(f"{root}/{path}", compression=None) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not begin with a dictionary frame")
        dictionary = source.read(size)
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        frame, data = decompressor.decompressobj(), b""
        parts: list[bytes] = []
        while True:
            if not data and not (data := source.read(1 << 20)):
                break
            parts.append(frame.decompress(data))
            data = b""
            if frame.eof:
                yield b"".join(parts)
                data, parts, frame = frame.unused_data, [], decompressor.decompressobj()
        if any(parts):
            raise ValueError(f"{path} ends inside a record")


def read_archives(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """The records of the named archives: ids, payload length and digest, type and reference."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for batch in batches:
            for name in batch.name:
                rows = []
                for data in read_records(name, folder):
                    rows.append(parse_record(data))
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows = []
                yield pd.DataFrame(rows, columns=columns, dtype=object)

    spread = files.select("name").repartition(max(1, files.count()), "name")
    return spread.mapInPandas(read, _RECORDS)
