"""Web pages in WARC files: written by Spark's text writer, read in splits of any size.

A WARC record ends where its Content-Length says, not at the next ``WARC/``: a page may
itself contain archived records.  A task that starts in the middle of a file can't know
whether a match is a record, so reading takes two passes:

1. Every split lists all matches that look like a record header and follows their lengths
   to the first offset beyond the split.  Pointer jumping over these offsets, from the
   start of each file, tells which record is the first real one of each split.
2. Every split is read from that record on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightrisk.llm.scratch import Scratch

SPLIT_BYTES = 16 << 20
LEAST_REVISIT_BYTES = 1000

_USUAL_HEADER = 1 << 16
_READ = 1 << 22
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_OPEN_HEADER = re.compile(rb"WARC/1\.[01]\r\n(?:[^\r\n]++\r\n)*+(?:[^\r\n]++\r?|\r)?\Z")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as WARC 1.1 files into a new ``folder``.

    The payload is the html in UTF-8, a null one empty.  Of pages with equal payloads of at
    least LEAST_REVISIT_BYTES, the one with the largest id is stored as ``response``; the
    others are ``revisit`` records that refer to it and have no payload of their own.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"),
                         F.octet_length(html).alias("bytes"))
    # only payloads that occur more than once, so that a unique page meets nothing
    keepers = (pages.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest")
               .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # stored, so that Spark knows its size and needn't move the pages if it is small
    scratch = Scratch(pages.sparkSession, "archives")
    keepers = scratch.keep(keepers, "keepers")
    revisit = F.col("keeper") != F.col("page_id")

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    url = F.regexp_replace("url", r"[\x00-\x20]", "")
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id")), line("WARC-Date", date),
        F.when(F.length(url) > 0, line("WARC-Target-URI", url)).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", name("keeper")), line("WARC-Profile", _PROFILE))).otherwise(""),
        line("Content-Type", "text/html; charset=utf-8"),
        line("Content-Length", F.when(revisit, "0").otherwise(F.col("bytes").cast("string"))),
        F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("html")))
    # the two line breaks that end a record are what the writer puts after each row
    pages.join(keepers, "digest", "left").select(record).write.option("lineSep", "\r\n\r\n").text(folder)
    scratch.drop("keepers")


def _open(path: str):
    store, name = fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", path))
    return store.open_input_file(name)


def _fields(header: re.Match) -> dict[str, str]:
    lines = header[1].decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def _successor(header: re.Match | None) -> int | None:
    """Offset just after the record whose header was matched, or None if it is no record."""
    length = _fields(header).get("content-length", "") if header else ""
    return header.end() + int(length) + 4 if length.isascii() and length.isdigit() else None


def _exits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each possible record of a split, where the chain of records leaves the split."""
    for batch in batches:
        for path, start, stop in zip(batch["path"], batch["start"], batch["stop"]):
            with _open(path) as file:
                data = file.read_at(stop - start + _USUAL_HEADER, start)
                places = [m.start() for m in re.finditer(rb"WARC/1\.", data) if m.start() < stop - start]
                # a header that the end of the data cuts is read on
                while start + len(data) < file.size() and any(_OPEN_HEADER.match(data, at) for at in places):
                    data += file.read_at(len(data), start + len(data))
            leads: dict[int, int] = {}
            for at in reversed(places):
                if (after := _successor(_HEADER.match(data, at))) is not None:
                    leads[at] = leads.get(after, after)
            yield pd.DataFrame({"path": path, "at": [start + a for a in leads], "exit": [start + x for x in leads.values()]})


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, at, stop in zip(batch["path"], batch["at"], batch["stop"]):
            found, held = [], 0
            with _open(path) as file:
                data, start = b"", at  # a window on the file, moved on when a record isn't inside
                while at < stop:
                    header = _HEADER.match(data, at - start)
                    if header is None or _successor(header) > len(data):
                        size = max(_READ, _successor(header) - header.start() if header else 0)
                        data, start = file.read_at(size, at), at
                        while (header := _HEADER.match(data)) is None and len(data) == size and _OPEN_HEADER.match(data):
                            size *= 2
                            data = file.read_at(size, at)
                        if header is None:
                            raise ValueError(f"{path}: no WARC record at {at}")
                        if _successor(header) > size:
                            data = file.read_at(_successor(header), at)
                    fields, after = _fields(header), _successor(header)
                    found.append((path, at, fields.get("warc-record-id"), fields.get("warc-type"),
                                  fields.get("warc-target-uri"), fields.get("warc-refers-to"), data[header.end():after - 4]))
                    held += after - header.end()
                    at = start + after
                    if held > _READ or at >= stop:
                        yield pd.DataFrame(found, columns=["path", "offset", "record_id", "record_type",
                                                           "target_uri", "refers_to", "payload"])
                        found, held = [], 0


def read_archives(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One row for each record of the uncompressed WARC files in ``folder``.

    Columns: path, offset, record_id, record_type, target_uri, refers_to, payload.  Empty
    files have no records; a file whose records don't follow each other without a gap
    fails the read.  Every split of ``split_bytes`` is read by a task of its own.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    splits = files.select("path", F.explode(F.expr(f"sequence(0, length - 1, {split_bytes})")).alias("start"), "length").select(
        "path", "start", F.least(F.col("start") + split_bytes, "length").alias("stop"))
    most, tasks = files.agg(F.max("length"), F.sum(F.ceil(F.col("length") / split_bytes))).first()
    most, tasks = most or 0, tasks or 1
    jumps = splits.repartition(tasks).mapInPandas(_exits, "path string, at long, exit long").checkpoint()
    reached = jumps.where("at = 0").select("path", "at")
    for _ in range((most // split_bytes + 1).bit_length()):  # each round doubles the splits covered
        onward = reached.join(jumps, ["path", "at"]).select("path", F.col("exit").alias("at"))
        reached = reached.union(onward).distinct().checkpoint()
        further = jumps.select("path", F.col("at").alias("exit"), F.col("exit").alias("next"))
        jumps = jumps.join(further, ["path", "exit"]).select("path", "at", F.col("next").alias("exit")).checkpoint()
    ended = reached.join(files.withColumnRenamed("path", "file"), F.expr("path = file and at >= length")).select("path")
    broken = files.join(ended, "path", "left_anti").first()
    if broken:
        raise ValueError(f"{broken['path']}: its WARC records end before the file does")
    within = F.expr(f"at - at % {split_bytes}").alias("start")
    return (reached.select("path", "at", within).join(splits, ["path", "start"]).select("path", "at", "stop")
            .repartition(tasks).mapInPandas(_records, "path string, offset long, record_id string, record_type string, "
                                   "target_uri string, refers_to string, payload binary"))
