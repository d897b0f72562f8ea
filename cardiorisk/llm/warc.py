"""Web archives (WARC 1.1) written and read by Spark, without a reader of its own for any file system.

Writing: each page is a record; pages whose payload another page already has are
written as revisits of it.  Records are rows of Spark's text writer.

Reading: the text reader splits the files at each ``WARC/1.``, so any part of a
file can be read alone.  Those bytes may also stand inside a payload.  Every
task therefore only notes candidates: where a record would start and, by its
stated length, where the next one would.  Starting at the beginning of a file and
following these pointers, in ever longer jumps from part to part, reaches exactly
the true records; all other candidates are dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiorisk.session import written

MAGIC = "WARC/1."
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CANDIDATES = (
    "file string, part long, bytes long, at long, next long, leaves long, whole boolean, record_type string, "
    "record_id string, target_uri string, refers_to string, payload_bytes long, payload_digest string"
)
CONTENTS = "file string, part long, at long, payload binary"


def write_pages(pages: DataFrame, path: str, shared_from: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes a record per row of (page_id, url, payload) to a new folder ``path``.

    Of pages with equal payloads of ``shared_from`` bytes or more, the one with the
    largest page_id is a response and the others revisit it; rows that repeat that
    page_id are responses too.  Null payloads are empty, null urls are left out,
    line breaks in urls are percent-encoded.  Only the pages' digests are grouped:
    payloads are shuffled only if the table of shared ones is too large to send to
    every task.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = F.octet_length("payload") >= shared_from
    groups = rows.where(large).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    groups = written(groups.select(F.col("digest").alias("shared"), "kept"), "shared_payloads")
    joined = rows.join(groups, large & (F.col("digest") == F.col("shared")), "left")
    revisit = F.coalesce(F.col("kept") != F.coalesce("page_id", F.col("kept") - 1), F.lit(False))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def page_uri(page: Column) -> Column:
        return F.concat(F.lit("<urn:x-page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(END)
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string")))
    uri = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(f"{MAGIC}1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", page_uri(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Refers-To", F.when(revisit, page_uri(F.col("kept")))),
        line("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    joined.select(record.alias("value")).write.option("lineSep", END).text(path)


class Record:
    """A candidate whose block is being read, piece by piece."""

    def __init__(self, at: int, head: bytes, keep: bool, most: int):
        lines = head.decode("utf-8", "replace").split("\r\n")
        self.fields = {k.strip().lower(): v.strip() for k, colon, v in (x.partition(":") for x in lines[1:]) if colon}
        self.left = int(self.fields["content-length"])
        if not 0 <= self.left <= most:
            raise ValueError("a length that no record of this file can have")
        self.at, self.next = at, at + len(MAGIC) + len(head) + len(END) + self.left + len(END)
        self.digest, self.size, self.stated = hashlib.sha1(), 0, None
        self.payload = bytearray() if keep else None
        self.before: bytes | None = b"" if self.fields.get("content-type", "").startswith("application/http") else None

    def feed(self, data: bytes) -> None:
        data = data[: self.left]
        self.left -= len(data)
        if self.before is not None:  # still in the header of the HTTP message
            self.before += data
            head, found, data = self.before.partition(END.encode())
            if not found:
                return
            sizes = [x.partition(b":")[2] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            self.stated = int(sizes[0]) if sizes and sizes[0].strip().isdigit() else None
            self.before = None
        self.digest.update(data)
        self.size += len(data)
        if self.payload is not None:
            self.payload += data

    def row(self) -> dict:
        get, revisit = self.fields.get, self.fields.get("warc-type") == "revisit"
        return {
            "at": self.at, "next": self.next, "whole": self.left == 0,
            "record_type": get("warc-type"), "record_id": get("warc-record-id"), "target_uri": get("warc-target-uri"), "refers_to": get("warc-refers-to"),
            # A revisit states size and digest of the payload it leaves out.
            "payload_bytes": self.stated if revisit else self.size,
            "payload_digest": get("warc-payload-digest", "").partition(":")[2].lower() if revisit else self.digest.hexdigest(),
        }


def _parts(batches: Iterator[pa.RecordBatch], keep: bool) -> Iterator[tuple[str, int, int | None, Record | None]]:
    """(file, part, None, record) for each candidate once read, (file, part, bytes, None) after each part."""
    key, at, open_records = None, 0, []
    for batch in batches:
        for file, part, piece, most in zip(*(batch.column(k).to_pylist() for k in ("file", "part", "piece", "file_size")), strict=True):
            first = (file, part) != key
            if first:
                if key:
                    yield from ((*key, None, r) for r in open_records)
                    yield *key, at, None
                key, at, open_records = (file, part), 0, []
            before_magic = first and part == 0  # what stands before the first magic of a file
            data = piece if before_magic else MAGIC.encode() + piece
            for record in open_records:
                record.feed(data)
            if not before_magic and piece[1:3] == b"\r\n" and (end := piece.find(END.encode())) > 0:
                try:
                    record = Record(at, piece[:end], keep, most)
                except (KeyError, ValueError):  # no possible length, so no record
                    record = None
                if record:
                    record.feed(piece[end + len(END) :])
                    open_records.append(record)
            yield from ((*key, None, r) for r in open_records if not r.left)
            open_records = [r for r in open_records if r.left]
            at += len(data)
    if key:
        yield from ((*key, None, r) for r in open_records)
        yield *key, at, None


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}[t]) for n, t in (x.split() for x in CANDIDATES.split(", "))])
    rows: list[dict] = []
    for file, part, size, record in _parts(batches, keep=False):
        if record:
            rows.append(record.row())
            continue
        # Follow the pointers inside this part, so that only its exit matters outside.
        leaves: dict[int, int] = {}
        for row in sorted(rows, key=lambda r: -r["at"]):
            leaves[row["at"]] = row["leaves"] = leaves.get(row["next"], row["next"])
        yield pa.RecordBatch.from_pylist([{"file": file, "part": part, "bytes": size, **row} for row in [{}, *rows]], schema=schema)
        rows = []


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file", pa.string()), ("part", pa.int64()), ("at", pa.int64()), ("payload", pa.binary())])
    for file, part, _, record in _parts(batches, keep=True):
        if record:
            yield pa.RecordBatch.from_pylist([{"file": file, "part": part, "at": record.at, "payload": bytes(record.payload)}], schema=schema)


class Archive:
    """The records of all WARC files under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        pieces = spark.read.option("lineSep", MAGIC).text(path)
        place = F.struct(F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("row"))
        self.pieces = pieces.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_size"), place.alias("place"))
        found = written(self._scan(_candidates, CANDIDATES), "warc_candidates")
        # A payload that holds the magic may go on in the next part of its file; such files are read in one go.
        self.cut = found.where("NOT whole").select("file").distinct()
        self.any_cut = not self.cut.isEmpty()
        if self.any_cut:
            self.cut = written(self.cut, "warc_cut")
            found = written(self._scan(_candidates, CANDIDATES), "warc_candidates")
        self.candidates = found

    def _scan(self, read, schema: str) -> DataFrame:
        if not getattr(self, "any_cut", False):
            return self.pieces.drop("place").mapInArrow(read, schema)
        apart = self.pieces.join(self.cut, "file", "left_anti").drop("place").mapInArrow(read, schema)
        whole = self.pieces.join(self.cut, "file").repartition("file").sortWithinPartitions("file", "place")
        return apart.unionByName(whole.select("file", F.lit(0).cast("long").alias("part"), "piece", "file_size").mapInArrow(read, schema))

    def records(self) -> DataFrame:
        """(file, offset, record_type, record_id, target_uri, refers_to, payload_bytes, payload_digest) of every true record.

        The digest is the SHA-1 of the payload as read; a revisit has no payload,
        and tells what its header states.  Files that don't begin with a record have none.
        """
        return self._reached().drop("part", "at")

    def with_payloads(self) -> DataFrame:
        """``records()`` with the bytes of each ``payload``; empty for revisits."""
        contents = self._scan(_contents, CONTENTS)
        return self._reached().join(contents, ["file", "part", "at"]).drop("part", "at")

    def _reached(self) -> DataFrame:
        # Where each part's first magic lies in its file: a running sum over the few parts of a file.
        sizes = self.candidates.where("at IS NULL").select("file", "part", "bytes")
        earlier = sizes.select("file", F.col("part").alias("other"), F.col("bytes").alias("before"))
        starts = sizes.join(earlier, "file").groupBy("file", "part").agg(F.sum(F.when(F.col("other") < F.col("part"), F.col("before")).otherwise(0)).alias("base"))
        found = self.candidates.where("at IS NOT NULL").join(starts, ["file", "part"])
        found = found.withColumn("offset", F.col("base") + F.col("at"))
        exits = found.select("file", (F.col("base") + F.col("leaves")).alias("offset")).distinct()
        entries = exits.unionByName(found.select("file").distinct().withColumn("offset", F.lit(0).cast("long"))).distinct()
        jumps = written(found.join(entries, ["file", "offset"]).select("file", "offset", (F.col("base") + F.col("leaves")).alias("to")), "warc_jumps")
        nodes = jumps.select("file", "offset")
        reached = nodes.where("offset = 0")
        known = reached.count()
        while True:
            ahead = reached.join(jumps, ["file", "offset"]).select("file", F.col("to").alias("offset")).join(nodes, ["file", "offset"])
            reached = written(reached.union(ahead).distinct(), "warc_reached")
            if (now := reached.count()) == known:
                break
            known = now
            onward = jumps.select("file", F.col("offset").alias("to"), F.col("to").alias("further"))
            jumps = written(jumps.join(onward, ["file", "to"]).select("file", "offset", F.col("further").alias("to")), "warc_jumps")
        marked = found.join(reached.withColumn("entered", F.lit(True)), ["file", "offset"], "left")
        return marked.groupBy("file", "part").applyInPandas(_follow, marked.select(*REACHED).schema)


REACHED = ["file", "part", "at", "offset", "record_type", "record_id", "target_uri", "refers_to", "payload_bytes", "payload_digest"]


def _follow(part: pd.DataFrame) -> pd.DataFrame:
    """The records of one part that the pointers lead to from where the part is entered."""
    after = dict(zip(part["at"], part["next"], strict=True))
    true = set()
    for at in part.loc[part["entered"].notna(), "at"]:
        while at in after and at not in true:
            true.add(at)
            at = after[at]
    return part.loc[part["at"].isin(true), REACHED]
