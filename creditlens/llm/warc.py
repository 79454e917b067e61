"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own; a seek table closes each file, and an
index maps every record to its file, frame and offset within the frame. Pages with equal payloads
are stored once: the others are revisits that refer to that record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.native import settled, shared_folder

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAMES_A_TASK = 64
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with the payload, or a revisit with its HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *head, "\r\n"]).encode() + block + b"\r\n\r\n"


def parse(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, bytes, int]:
    """Headers, HTTP header, payload and end of the record that starts at `at`."""
    stop = data.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in data[at:stop].decode().split("\r\n")[1:])
    end = stop + 4 + int(head["Content-Length"])
    http, _, payload = data[stop + 4 : end].partition(b"\r\n\r\n")
    return head, http, payload, end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame: sizes of all frames, compressed and not."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_seek_table(file: object) -> list[tuple[int, int, int]]:
    """(offset, compressed size, size) of each frame of an open archive."""
    file.seek(file.size() - 9)
    n, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file does not end in a seek table")
    file.seek(file.size() - 9 - 8 * n)
    sizes, out, at = file.read(8 * n), [], 0
    for packed, full in struct.iter_unpack("<II", sizes):
        out.append((at, packed, full))
        at += packed
    return out


def write(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", frame_bytes: int = 1 << 20,
          file_bytes: int = 64 << 20) -> DataFrame:
    """Writes a record per page (page_id, url, html) and returns the index.

    Index: page_id, path, frame, start (within the decompressed frame). Of pages with equal payloads
    the one with the largest page_id is stored. Null html is an empty payload. Pages without page_id are
    stored like others, and repeated ones each on their own. Each attempt of a task
    writes files of its own, and the index names those of the attempts that succeeded.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    twins = pages.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    placed = pages.join(settled(twins.drop("n"), "twins"), "digest", "left").select(
        F.col("page_id").cast("string"), "url", "html",
        F.when(~F.col("kept").eqNullSafe(F.col("page_id")), F.col("kept")).cast("string").alias("refers_to"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        packer, out, frames, frame, held, index = zstandard.ZstdCompressor(), None, [], [], 0, []

        def end_frame() -> None:
            nonlocal frame, held
            data = b"".join(frame)
            packed = packer.compress(data)
            out.write(packed)
            frames.append((len(packed), len(data)))
            frame, held = [], 0

        def end_file() -> pd.DataFrame:
            nonlocal out, frames, index
            if frame:
                end_frame()
            out.write(seek_table(frames))
            out.close()
            done, out, frames, index = index, None, [], []
            return pd.DataFrame(done, columns=["page_id", "path", "frame", "start"])

        for batch in batches:
            for page, url, html, kept in batch.itertuples(index=False):
                if out is None:
                    name = f"{root}/{uuid.uuid4().hex}.warc.zst"
                    out = store.open_output_stream(name, compression=None)
                index.append((page, name, len(frames), held))
                frame.append(record(page or "", url, html.encode("utf-8"), kept, date))
                held += len(frame[-1])
                if held >= frame_bytes:
                    end_frame()
                    if sum(f[0] for f in frames) >= file_bytes:
                        yield end_file()
        if out is not None:
            yield end_file()

    return settled(placed.mapInPandas(pack, "page_id string, path string, frame int, start long").withColumn(
        "page_id", F.col("page_id").cast("long")), "archive-index")


def fetch(index: DataFrame, folder: str) -> DataFrame:
    """Reads the indexed records, decompressing only the frames that hold them.

    Per record: page_id, url, payload_bytes, payload_digest, record_type, refers_to and payload, which is
    null for revisits.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for path, frame, starts in batch.itertuples(index=False):
                with store.open_input_file(path) as file:
                    at, size, full = read_seek_table(file)[frame]
                    file.seek(at)
                    data = unpacker.decompress(file.read(size), max_output_size=full)
                rows = []
                for start in starts:
                    head, http, payload, _ = parse(data, start)
                    other = head.get("WARC-Refers-To")
                    rows.append((head["WARC-Record-ID"][10:-1] or None, head.get("WARC-Target-URI"),
                                 int(re.search(rb"Content-Length: (\d+)", http)[1]), head["WARC-Payload-Digest"][5:],
                                 head["WARC-Type"], other and other[10:-1], None if other else payload))
                yield pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type",
                                                  "refers_to", "payload"])

    # The index is small beside the frames it leads to, so its own size must not set the number of tasks.
    tasks = -(-index.select("path", "frame").distinct().count() // FRAMES_A_TASK)
    return index.repartition(max(tasks, 1), "path", "frame").groupBy("path", "frame").agg(
        F.collect_list("start").alias("starts")).mapInPandas(
        read, "page_id string, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to string, payload binary").withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def archive_folder(df: DataFrame) -> str:
    """A new folder for archives within the shared one."""
    return f"{shared_folder(df)}/archives-{uuid.uuid4().hex}"
