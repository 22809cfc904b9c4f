"""Write pages to WARC archives and read them back by their chain of records.

The byte string that opens a record can also stand inside a payload, so finding
it proves nothing. Each task cuts its part of a file at every such string and
says, for each cut, where the record would end if it were one: its successor.
The first byte of a file is a record, and so is what a record's successor
points to. Pointer jumping follows all chains of a file at once, doubling the
stride in every turn, and keeps only the records that the start reaches.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binsight.llm.shared import stored
from binsight.session import job_folder, ship_by_value

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Shorter payloads are written out even if they repeat: a reference is no shorter.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to WARC files in ``path``.

    Of rows with equal payloads of MIN_REVISIT_BYTES or more, the one with the
    smallest page_id is a response and the others are revisits of it. A null
    html is an empty payload; a null or broken url is left out of the header.
    Repeated rows of one page_id are records of their own; of the first page's
    rows, each is a response.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.octet_length(payload).alias("bytes"), F.sha2(payload, 256).alias("digest"))
    first = pages.filter(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy(F.col("digest").alias("_digest")).agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    # Written out, so that Spark knows its size: payloads are only shuffled if many of them repeat.
    repeated = stored(first.filter("first < last").drop("last"), "warc-repeated")
    pages = pages.join(repeated, F.col("digest") == F.col("_digest"), "left")
    revisit = (F.col("bytes") >= MIN_REVISIT_BYTES) & F.coalesce(F.col("page_id") > F.col("first"), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"), line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    url = F.when(~F.col("url").rlike(r"[\x00-\x20]"), line("WARC-Target-URI", F.col("url")))
    refers = F.concat(line("WARC-Refers-To", record(F.col("first"))), line("WARC-Profile", F.lit(REVISIT_PROFILE)))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    header = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", record(F.col("page_id"))),
        F.coalesce(url, F.lit("")), F.when(revisit, refers).otherwise(""), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # A record ends in two line breaks, which the text writer puts after each row.
    pages.select(F.concat(header, block).alias("value")).write.option("lineSep", END).text(path)


def _cuts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the cuts of each file part and read what each says of itself, as if it were a record."""
    part, offset = None, 0
    for batch in batches:
        rows = []
        for file, start, cut in zip(batch["file"], batch["start"], batch["cut"]):
            if part != (file, start):
                part, offset = (file, start), 0
            header, found, _ = cut.partition(END.encode())
            fields = dict(x.split(b": ", 1) for x in header.split(b"\r\n") if b": " in x)
            length = fields.get(b"Content-Length", b"")
            size = len(MAGIC) + len(header) + len(END) + int(length) + len(END) if found and length.isdigit() else None
            rows.append((file, start, offset, size, cut))
            offset += len(MAGIC) + len(cut)
        yield pd.DataFrame(rows, columns=["file", "start", "offset", "size", "cut"]).astype({"size": "Int64"})


def numbered_cuts(frame: DataFrame) -> DataFrame:
    """(file, start, offset, size, cut): every cut, its offset in its part of the file and its size as a record."""
    cuts = frame.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                        F.col("value").cast("binary").alias("cut"))
    return cuts.mapInPandas(_cuts, "file string, start long, offset long, size long, cut binary")


def candidate_records(cuts: DataFrame) -> DataFrame:
    """(file, start, offset, at, next) for every cut: where in the file it lies and where its record would end."""
    end = F.col("offset") + F.octet_length("cut") + len(MAGIC)
    cuts = stored(cuts.select("file", "start", "offset", "size", end.alias("end")), "warc-cuts")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = cuts.groupBy("file", "start").agg(F.max("end").alias("length"))
    parts = parts.select("file", "start", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("base"))
    # The reader cuts before the first magic string too; that empty cut puts all others one string further on.
    at = F.col("base") + F.col("offset") - len(MAGIC)
    return cuts.join(parts, ["file", "start"]).select("file", "start", "offset", at.alias("at"), (at + F.col("size")).alias("next"))


def reachable(links: DataFrame) -> DataFrame:
    """The (file, at) that the start of each file reaches over ``links`` (file, at, next).

    Every turn adds what the records reached so far point to with the present
    stride, then doubles the stride of all pointers.
    """
    links = stored(links.filter("next is not null").select("file", "at", "next"), "warc-links")
    reached = links.filter("at = 0").select("file", "at")
    known = reached.count()
    while True:
        ahead = reached.join(links, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = stored(reached.union(ahead).distinct(), "warc-reached")
        onward = links.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        links = stored(links.join(onward, ["file", "next"]).select("file", "at", F.col("after").alias("next")), "warc-links")
        before, known = known, reached.count()
        if known == before:
            return reached


def read_archives(opened: DataFrame) -> DataFrame:
    """The records of archives that :func:`open_archives` opened.

    Per record: page_id, record_type, refers_to, payload (null for a revisit),
    payload_bytes and payload_digest, both of the full payload; a response's are
    taken from the payload itself.
    """
    cuts = numbered_cuts(opened)
    candidates = candidate_records(cuts)
    records = reachable(candidates).withColumn("record", F.lit(True))
    # A payload that holds the magic string was cut there: its parts go back to the record before them.
    so_far = Window.partitionBy("file").orderBy("at")
    owner = F.max(F.when(F.col("record"), F.col("at"))).over(so_far)
    owned = candidates.join(records, ["file", "at"], "left").withColumn("owner", owner)
    parts = F.count("*").over(Window.partitionBy("file", "owner"))
    # Most cuts are whole records. The rest is written out: if it is small, the payloads need no shuffle.
    broken = stored(owned.withColumn("parts", parts).filter("parts > 1 or owner is null").select("file", "start", "offset", "at", "owner"),
                    "warc-broken")
    place = ["file", "start", "offset"]
    pieces = cuts.join(broken.filter("owner is not null"), place).groupBy("file", "owner").agg(
        F.sort_array(F.collect_list(F.struct("at", "cut"))).alias("cuts"))
    mended = F.aggregate("cuts", F.lit(b""), lambda all, x: F.concat(all, F.lit(MAGIC.encode()), x["cut"]))
    mended = F.substring(mended, len(MAGIC) + 1, 2**31 - 1)
    whole = cuts.join(broken, place, "left_anti").select("cut").union(pieces.select(mended.alias("cut")))
    return whole.mapInPandas(_parsed, "page_id long, record_type string, refers_to long, payload binary, payload_bytes long, header_digest string").select(
        "page_id", "record_type", "refers_to", "payload", "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "header_digest").alias("payload_digest"))


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    page = lambda field: int(field.removeprefix(b"<urn:page:").removesuffix(b">")) if field else None
    for batch in batches:
        rows = []
        for cut in batch["cut"]:
            header, _, rest = cut.partition(END.encode())
            fields = dict(x.split(b": ", 1) for x in header.split(b"\r\n") if b": " in x)
            http, _, payload = rest[: int(fields[b"Content-Length"])].partition(END.encode())
            revisit = fields[b"WARC-Type"] == b"revisit"
            length = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
            rows.append((page(fields.get(b"WARC-Record-ID")), fields[b"WARC-Type"].decode(), page(fields.get(b"WARC-Refers-To")),
                         None if revisit else payload, length, fields[b"WARC-Payload-Digest"].decode().removeprefix("sha256:")))
        frame = pd.DataFrame(rows, columns=["page_id", "record_type", "refers_to", "payload", "payload_bytes", "header_digest"])
        yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def open_archives(spark, path: str) -> DataFrame:
    """The files below ``path``, cut at every string that could open a record."""
    return spark.read.option("lineSep", MAGIC).text(path)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and read the records back."""
    path = job_folder(pages.sparkSession, "warc")
    write_archives(pages, path)
    return read_archives(open_archives(pages.sparkSession, path))


ship_by_value(sys.modules[__name__])
