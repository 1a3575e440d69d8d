"""WARC archives as a Spark data source, with payloads in chunks.

``df.write.format("warc")`` and ``spark.read.format("warc")`` take and give a chunked record
table: a payload is as many rows as it has chunks, each with the record's id and the chunk's
number. Writer and reader pass one chunk at a time, so no record is held in memory as a whole.
Every row that is read also has the digest of the payload up to there; that of the last chunk
is the digest of the whole.

Each write task makes one file of gzipped records. Files of failed or repeated tasks may stay
behind; the list that is written at the end names those that count, and the reader follows it.

Pages with equal payloads of some size are stored once; the others become revisit records.

Defined results: a null payload is empty; a record without an id keeps none; pages repeated
with the same id and payload are each a record of the same kind; different payloads under one id
are told apart, so each is stored; other columns are ignored.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage

from lineweave.session import fresh_scratch_path

CHUNK_BYTES = 1 << 20
MIN_REVISIT_BYTES = 1000
LIST = "_archives.json"
CAPTURED = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = ("record_id long, record_type string, refers_to long, url string, chunk_no int, data binary, "
          "payload_bytes long, payload_digest string, last boolean")


def open_folder(path: str):
    """(filesystem, path in it) of a local folder or one in shared storage."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def record_head(row) -> bytes:
    """WARC and HTTP headers of a record; the payload, if any, follows."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row.payload_bytes}\r\n\r\n").encode()
    revisit = row.record_type == "revisit"
    fields = {
        "WARC-Type": row.record_type, "WARC-Record-ID": _name(row.record_id), "WARC-Date": CAPTURED,
        "WARC-Target-URI": None if row.url is None else quote(row.url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{row.payload_digest}",
        "WARC-Refers-To": _name(row.refers_to) if revisit else None, "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + (0 if revisit else row.payload_bytes))}
    lines = [f"{k}: {v}\r\n" for k, v in fields.items() if v is not None]
    return ("WARC/1.1\r\n" + "".join(lines) + "\r\n").encode() + http


def _name(record_id: int | None) -> str:
    return f"<urn:record:{'' if record_id is None else record_id}>"


def _number(name: str | None) -> int | None:
    digits = (name or "").rpartition(":")[2].rstrip(">")
    return int(digits) if digits else None


class Written(WriterCommitMessage):
    def __init__(self, name: str | None):
        self.name = name


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator) -> Written:
        """Rows of a record come one after another, in order of chunks."""
        store, folder = open_folder(self.path)
        store.create_dir(folder, recursive=True)
        name, out, packer = f"{uuid.uuid4().hex}.warc.gz", None, None
        for row in iterator:
            out = out or store.open_output_stream(f"{folder}/{name}", compression=None)
            if row.chunk_no == 0:
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(packer.compress(record_head(row)))
            if row.record_type != "revisit":
                out.write(packer.compress(bytes(row.data)))
            if row.last:
                out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        if out is None:
            return Written(None)
        out.close()
        return Written(name)

    def commit(self, messages) -> None:
        store, folder = open_folder(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{LIST}") as out:
            out.write(json.dumps(sorted(m.name for m in messages if m and m.name)).encode())


def _fields(stream) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        key, _, value = line.decode("utf-8").partition(":")
        fields[key.lower()] = value.strip()
    return fields


def read_records(stream, with_data: bool, chunk_bytes: int = CHUNK_BYTES):
    """Chunk rows of all records in a stream of WARC text, in the order of ``SCHEMA``."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        warc = _fields(stream)
        stream.readline()
        size = int(_fields(stream).get("content-length", 0))
        kind, digest = warc["warc-type"], warc["warc-payload-digest"].removeprefix("sha1:")
        names = (_number(warc["warc-record-id"]), kind, _number(warc.get("warc-refers-to")), warc.get("warc-target-uri"))
        if kind == "revisit":
            yield (*names, 0, None, size, digest, True)
            continue
        so_far, done, number = hashlib.sha1(), 0, 0
        while number == 0 or done < size:
            data = stream.read(min(chunk_bytes, size - done))
            if not data and size:
                raise ValueError(f"record {names[0]} ends after {done} of {size} bytes")
            so_far.update(data)
            done += len(data)
            yield (*names, number, data if with_data else None, done, so_far.hexdigest(), done >= size)
            number += 1
        if so_far.hexdigest() != digest:
            raise ValueError(f"the payload of record {names[0]} doesn't match its digest")


class ArchiveFile(InputPartition):
    def __init__(self, name: str):
        self.name = name


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_data: bool):
        self.path, self.with_data = path, with_data

    def partitions(self):
        store, folder = open_folder(self.path)
        with store.open_input_stream(f"{folder}/{LIST}") as file:
            return [ArchiveFile(n) for n in json.loads(file.read())] or [ArchiveFile("")]

    def read(self, partition):
        if partition.name:
            store, folder = open_folder(self.path)
            with store.open_input_stream(f"{folder}/{partition.name}", compression=None) as file:
                with gzip.GzipFile(fileobj=file) as records:
                    yield from read_records(records, self.with_data)


class WarcSource(DataSource):
    """Options: path; payload=false leaves the data column null when reading."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def chunked_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                    chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunked record table of a table of pages, equal payloads being stored once."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("record_id"), F.col(url_col).alias("url"), payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    facts = rows.select("record_id", "payload_bytes", "payload_digest").where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
    stored = facts.groupBy("payload_digest").agg(
        F.max("record_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = facts.join(stored, "payload_digest").where("record_id <> refers_to").select(
        "record_id", "payload_digest", "refers_to").distinct()
    revisit = F.col("refers_to").isNotNull()
    count = F.when(revisit, 1).otherwise(F.greatest(F.ceil(F.col("payload_bytes") / chunk_bytes), F.lit(1))).cast("int")
    data = F.call_function("substring", F.col("payload"), F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes))
    return rows.join(revisits, ["record_id", "payload_digest"], "left").select(
        "*", revisit.alias("_revisit"), count.alias("_count"), F.explode(F.sequence(F.lit(0), count - 1)).alias("chunk_no")).select(
        "record_id", F.when(F.col("_revisit"), "revisit").otherwise("response").alias("record_type"), "refers_to", "url",
        "chunk_no", F.when(~F.col("_revisit"), data).alias("data"), "payload_bytes", "payload_digest",
        (F.col("chunk_no") == F.col("_count") - 1).alias("last"))


def write_archives(records: DataFrame, path: str) -> None:
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list each page's record."""
    path = fresh_scratch_path(spark, "archives")
    write_archives(chunked_records(spark.read.parquet(f"{data_dir}/pages.parquet")), path)
    return read_archives(spark, path, payload=False).where("last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
