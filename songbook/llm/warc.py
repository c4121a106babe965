"""Web pages written to WARC archives, and archives read back.

Pages are sorted by page_id into shards whose bounds follow from the pages
alone, so every run writes the same files.  A task writes a shard as a row of
files, starting a new one when the compressed size reaches a limit, under
temporary names.  Only the files of tasks that Spark counted as successful are
then renamed and listed in a manifest, and only files in a manifest are read.

A page whose payload equals that of a page with a smaller id becomes a revisit
record: headers and digest, without the payload.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_BYTES = 64 << 20
FILE_BYTES = 32 << 20
#: Payloads below this size are always written in full.
REVISIT_BYTES = 100
DATE = "2026-01-01T00:00:00Z"
_RANGES = 4096
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = "shard int, number int, temporary string, name string, bytes bigint, records bigint, sha256 string"
_RECORDS = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
            "payload binary")


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder named as Spark names it."""
    if "://" not in folder or folder.startswith("file:"):
        return pafs.LocalFileSystem(), re.sub("^file:/*", "/", folder)
    return pafs.FileSystem.from_uri(folder)


def _record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    lines = [*headers, ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """The response record of a page, or its revisit record if ``refers_to`` is given."""
    kind = "response" if refers_to is None else "revisit"
    headers = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", DATE),
               ("Content-Type", "application/http;msgtype=response"),
               ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}")]
    if url is not None:
        headers.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", _PROFILE)]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _record(headers, http.encode() + (payload if refers_to is None else b""))


def _info() -> bytes:
    return _record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", "<urn:archive:info>"), ("WARC-Date", DATE),
                    ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n")


def _writer(folder: str, file_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open(folder)
        attempt, out, rows = uuid.uuid4().hex, None, []
        shard, number, size, records, digest = None, 0, 0, 0, None
        marked, originals = None, {}  # the page whose repeated payloads were named last, and their first pages

        def close() -> None:
            if out is not None:
                out.close()
                rows.append((shard, number, f"{attempt}-{shard}-{number}.tmp", f"pages-{shard:06d}-{number:04d}.warc.gz", size,
                             records, digest.hexdigest()))

        def put(data: bytes) -> None:
            nonlocal size
            out.write(data)
            digest.update(data)
            size += len(data)

        for batch in batches:
            for row in batch.to_pylist():
                if row["html"] is None:  # comes before the page itself
                    if row["page_id"] != marked:
                        marked, originals = row["page_id"], {}
                    originals[row["digest"]] = row["refers_to"]
                    continue
                payload = row["html"]
                refers_to = originals.get(hashlib.sha256(payload).hexdigest()) if row["page_id"] == marked else None
                data = page_record(row["page_id"], row["url"], payload, refers_to)
                if row["shard"] != shard or size + len(data) > file_bytes and records:
                    close()
                    number = number + 1 if row["shard"] == shard else 0
                    shard, size, records, digest = row["shard"], 0, 0, hashlib.sha256()
                    out = fs.open_output_stream(f"{root}/{attempt}-{shard}-{number}.tmp", compression=None)
                    put(_info())
                put(data)
                records += 1
        close()
        names = [f.strip().split(" ")[0] for f in _FILES.split(",")]
        if rows:
            columns = [pa.array(c) for c in zip(*rows)]
            columns[:2] = [c.cast(pa.int32()) for c in columns[:2]]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _publisher(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                # a task that runs again finds its files renamed
                if fs.get_file_info(f"{root}/{row['temporary']}").type == pafs.FileType.File:
                    fs.move(f"{root}/{row['temporary']}", f"{root}/{row['name']}")
            yield batch

    return run


def _shards(pages: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """``pages`` with ``shard``, ranges of page_id that hold about ``shard_bytes`` each, and their number.

    The ids' span is cut into equal ranges, whose sizes are summed over all pages
    and dealt to shards in order.
    """
    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    if low is None:
        return pages.withColumn("shard", F.lit(0)), 1
    width = (high - low) // _RANGES + 1
    place = F.coalesce(F.floor((F.col("page_id") - low) / width), F.lit(0)).cast("int")
    sizes = dict(pages.groupBy(place.alias("place")).agg(F.sum(F.octet_length("html"))).collect())
    shards, filled, shard = [], 0, 0
    for at in range(_RANGES):
        if filled >= shard_bytes:
            shard, filled = shard + 1, 0
        shards.append(shard)
        filled += sizes.get(at) or 0
    return pages.withColumn("shard", F.element_at(F.array(*map(F.lit, shards)), place + 1)), shard + 1


def write_pages(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes ``pages(page_id, url, html)`` as archives into the new ``folder``; returns their manifest.

    A null html is an empty payload.  Rows that share a page_id are all written;
    those whose id is the smallest with a payload are all responses.  Rows without
    a page_id come first and are responses.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.encode(F.col("html").cast("string"), "UTF-8"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), html.alias("html"))
    pages, shards = _shards(pages, shard_bytes)
    fs, root = _open(folder)
    fs.create_dir(root, recursive=True)
    digests = (pages.where(F.octet_length("html") >= REVISIT_BYTES).where("page_id is not null")
               .select("page_id", "shard", F.sha2("html", 256).alias("digest")))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    revisits = (digests.join(first, "digest").where("page_id > refers_to").distinct()
                .select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("html"), "shard",
                        "digest", "refers_to"))
    rows = pages.withColumns({"digest": F.lit(None).cast("string"), "refers_to": F.lit(None).cast("bigint")}).unionByName(revisits)
    sorted_rows = rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "page_id", F.col("html").isNotNull(), "url", "html")
    sorted_rows.mapInArrow(_writer(folder, file_bytes), _FILES).write.parquet(f"{folder}/written")
    written = spark.read.parquet(f"{folder}/written")
    written.mapInArrow(_publisher(folder), _FILES).drop("temporary").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a gzip-compressed archive."""
    unpacker, data, raw = zlib.decompressobj(31), b"", b""
    while True:
        raw = raw or stream.read(1 << 20)
        if not raw:
            if data:
                raise ValueError("archive ends inside a record")
            return
        data += unpacker.decompress(raw)
        raw = b""
        if unpacker.eof:
            raw, unpacker = unpacker.unused_data, zlib.decompressobj(31)
            head, _, rest = data.partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            length = int(headers["Content-Length"])
            if len(rest) != length + 4:
                raise ValueError(f"record {headers['WARC-Record-ID']} has not the length it names")
            yield headers, rest[:length]
            data = b""


def _page(header: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", header or "")
    return int(found[1]) if found else None


def _reader(folder: str, payloads: bool):
    def parsed(headers: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        named = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        length = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
        if headers["WARC-Type"] == "response" and (hashlib.sha256(payload).hexdigest(), len(payload)) != (named, length):
            raise ValueError(f"payload of {headers['WARC-Record-ID']} differs from its digest or length")
        return (_page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), length, named, headers["WARC-Type"],
                _page(headers.get("WARC-Refers-To")), payload if payloads and headers["WARC-Type"] == "response" else None)

    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [f.strip().split(" ")[0] for f in _RECORDS.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open(folder)
        for name in (n for batch in batches for n in batch.column("name").to_pylist()):
            with fs.open_input_stream(f"{root}/{name}", compression=None) as stream:
                rows = []
                for headers, block in records(stream):
                    if headers["WARC-Type"] != "warcinfo":
                        rows.append(parsed(headers, block))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def read_pages(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The page records of all archives in the manifest of ``folder``.

    Every payload is checked against its digest and length.  ``payload_bytes`` and
    ``payload_digest`` describe the full payload also for revisits, which have
    none of their own; ``refers_to`` names the page that holds it.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("name")
    return files.repartition(max(1, files.count())).mapInArrow(_reader(folder, payloads), _RECORDS)
