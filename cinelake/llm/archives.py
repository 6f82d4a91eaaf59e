"""Web archives: writing pages as WARC records, reading them back, and one ordered index over all.

Archives are written in parallel, so each holds captures of any URL.  Their
index is merged externally: every task sorts the captures it has read into a
run and cuts it at shared key bounds; the pieces between two bounds, one from
each run, then meet in one task, where a loser tree merges them.
"""

from __future__ import annotations

import bisect
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.lineage import checkpoint_dir, materialize
from cinelake.sources.tables import read_table

#: Payloads under this many bytes are stored as often as they come.
LEAST_SHARED_BYTES = 100
#: Captures that one run, and one merge, should hold.
RUN_ROWS = 50_000
#: Keys per merge from which the bounds are chosen.
_KEYS_PER_MERGE = 50

_CRLF = "\r\n"
_ORDER = ["url_key", "captured_at", "page_id"]
_INDEX = (
    "url_key string, captured_at timestamp, page_id long, url string, record_type string,"
    " refers_to long, payload_bytes long, payload_digest string"
)


def page_archive_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives all pages and returns the merged index of what the archives hold.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``, ``url_key`` and ``captured_at``, in the order of URL key and
    capture time.  Pages carry no time, so a page's number stands for it.  The
    archives stay in a new folder under the session's checkpoint folder.
    """
    pages = read_table(spark, source_dir, "pages")
    timed = pages.select("page_id", "url", F.col("html").alias("payload"), F.timestamp_seconds(F.coalesce("page_id", F.lit(0))).alias("captured_at"))
    archive = uuid.uuid4().hex
    path = f"{checkpoint_dir(spark)}/archives-{archive}"
    write_archives(timed, path, archive)
    return merged_index(read_archives(spark, path, archive)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )


def write_archives(captures: DataFrame, path: str, archive: str) -> None:
    """Writes one WARC record per row into gzip files under ``path``.

    ``captures`` has ``page_id``, ``url``, ``payload`` (text, null: empty) and
    ``captured_at``.  Of equal payloads of at least 100 bytes, the one with the
    smallest ``page_id`` is stored as a response (rows that repeat that number
    too) and the others as revisits that refer to it.  Other columns are
    ignored.  ``archive`` is the archive's number, a UUID in hexadecimal; every
    record begins by naming it, which tells records apart from payloads that
    hold archives themselves.
    """
    payload = F.coalesce(F.col("payload"), F.lit(""))
    rows = captures.select("page_id", "url", "captured_at", payload.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload"), "digest": F.sha2(F.col("payload").cast("binary"), 256)})
    shared = rows.filter(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    ).filter("copies > 1").drop("copies")
    typed = rows.join(shared, "digest", "left").withColumn("revisit", F.coalesce(~F.col("first_id").eqNullSafe(F.col("page_id")) & F.col("first_id").isNotNull(), F.lit(False)))
    typed.select(_record(archive)).write.option("lineSep", _CRLF).option("compression", "gzip").text(path)


def _opening(archive: str) -> str:
    return f"WARC/1.1{_CRLF}WARC-Warcinfo-ID: <{uuid.UUID(archive).urn}>{_CRLF}"


def _record(archive: str) -> Column:
    """A whole WARC record but for its last line end, which the writer adds."""
    text = lambda value: F.coalesce(value.cast("string"), F.lit(""))
    number = lambda value: F.concat(F.lit("<urn:page:"), text(value), F.lit(">"))
    # Formatting the time itself would give it in the session's zone.
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds("captured_at"))
    # Line ends in a URL would break the header.
    url = F.replace(F.replace(text(F.col("url")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "), text(F.col("size")), F.lit(2 * _CRLF))
    block = F.when(F.col("revisit"), head).otherwise(F.concat(head, "payload"))
    fields = [
        ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", number(F.col("page_id"))),
        ("WARC-Date", F.concat(F.replace(utc.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(F.col("revisit"), number(F.col("first_id")))),
        ("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Target-URI", url),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = F.concat_ws("", *(F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF)) for name, value in fields))
    return F.concat(F.lit(_opening(archive)), lines, F.lit(_CRLF), block, F.lit(_CRLF)).alias("value")


def read_archives(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """The captures in the archives that :func:`write_archives` wrote, with the ``payload`` of responses.

    The digest of a response is computed from the payload that was read; that
    of a revisit comes from its header, as does the length.
    """
    records = spark.read.option("lineSep", _opening(archive)).text(path).filter("value <> ''")
    headers, rest = F.substring_index("value", 2 * _CRLF, 1), F.locate(2 * _CRLF, F.col("value"))
    split = records.select(F.concat(F.lit(_CRLF), headers, F.lit(_CRLF)).alias("headers"), F.substring("value", rest + 4, F.length("value")).alias("block"))
    field = lambda name, value="[^\r]*": F.regexp_extract("headers", rf"\r\n{name}: ({value})\r\n", 1)
    number = lambda name: F.regexp_extract("headers", rf"\r\n{name}: <urn:page:(-?[0-9]+)>\r\n", 1).try_cast("bigint")
    http = F.locate(2 * _CRLF, F.col("block"))
    # Two line ends close each record.
    payload = F.substring("block", http + 4, F.length("block") - http - 7)
    revisit = field("WARC-Type") == "revisit"
    url = field("WARC-Target-URI")
    return split.select(
        url_key(url).alias("url_key"), field("WARC-Date").cast("timestamp").alias("captured_at"),
        number("WARC-Record-ID").alias("page_id"), url.alias("url"), field("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
        F.when(revisit, F.regexp_extract("block", r"Content-Length: ([0-9]+)\r\n", 1).cast("bigint")).otherwise(F.octet_length(payload)).alias("payload_bytes"),
        F.when(revisit, F.substring(field("WARC-Payload-Digest"), 8, 64)).otherwise(F.sha2(payload.cast("binary"), 256)).alias("payload_digest"),
        F.when(~revisit, payload).alias("payload"),
    )


def url_key(url: Column) -> Column:
    """The URL with its host first, reversed, so that a site's pages sort together."""
    bare = F.lower(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://", ""))
    host = F.regexp_extract(bare, r"^([^/?#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substring(bare, F.length(host) + 1, F.length(bare)))


def merged_index(captures: DataFrame) -> DataFrame:
    """The captures' index, ordered by URL key, capture time and page across all partitions.

    ``captures`` has the columns of :func:`read_archives`; payloads are left
    out.  A URL with very many captures is spread over several merges, since
    time and page are part of the bounds.  Repeated captures stay; a null
    number comes first.  No captures give an empty index.
    """
    names = [field.split()[0] for field in _INDEX.split(", ")]
    index = materialize(captures.select(*names))
    total = index.count()
    merges = max(1, -(-total // RUN_ROWS))
    every = max(1, total // (merges * _KEYS_PER_MERGE))
    keys = index.select(*_ORDER).filter(F.pmod(F.xxhash64(*_ORDER), F.lit(every)) == 0)
    found = sorted(_keys(keys.toArrow())) if merges > 1 else []
    bounds = [found[len(found) * i // merges] for i in range(1, merges)] if found else []

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        count = 0
        for batch in batches:
            waiting.append(batch)
            count += len(batch)
            if count >= RUN_ROWS:
                yield from _cut(pa.Table.from_batches(waiting), bounds)
                waiting, count = [], 0
        if waiting:
            yield from _cut(pa.Table.from_batches(waiting), bounds)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, pieces = None, []
        for batch in batches:
            for part, piece in zip(batch["part"].to_pylist(), batch["run"].to_pylist()):
                if part != current and pieces:
                    yield from _merged(pieces)
                    pieces = []
                current = part
                pieces.append(pa.ipc.open_stream(piece).read_all())
        if pieces:
            yield from _merged(pieces)

    pieces = index.mapInArrow(runs, "part int, run binary")
    return pieces.repartitionByRange(merges, "part").sortWithinPartitions("part").mapInArrow(merge, _INDEX)


def _keys(table: pa.Table) -> list[tuple]:
    """Sort keys of the rows; a null number sorts before all others."""
    columns = [table["url_key"].to_pylist(), table["captured_at"].cast(pa.int64()).to_pylist(), table["page_id"].to_pylist()]
    return [(url, time, number is not None, number or 0) for url, time, number in zip(*columns)]


def _cut(table: pa.Table, bounds: Sequence[tuple]) -> Iterator[pa.RecordBatch]:
    """Sorts rows into a run and yields its pieces between the bounds."""
    keys = _keys(table)
    order = sorted(range(len(keys)), key=keys.__getitem__)
    run, ranked = table.take(order), [keys[i] for i in order]
    edges = [0, *(bisect.bisect_left(ranked, bound) for bound in bounds), len(ranked)]
    for part, (start, end) in enumerate(zip(edges, edges[1:])):
        if start < end:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, run.schema) as stream:
                stream.write_table(run.slice(start, end - start))
            piece = pa.array([sink.getvalue().to_pybytes()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), piece], ["part", "run"])


def _merged(runs: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    """The rows of sorted tables, in order."""
    starts, offset = [], 0
    for run in runs:
        starts.append(offset)
        offset += len(run)
    order = [starts[run] + row for run, row in merge_order([_keys(run) for run in runs])]
    yield from pa.concat_tables(runs).take(order).combine_chunks().to_batches()


def merge_order(runs: Sequence[Sequence]) -> Iterator[tuple[int, int]]:
    """The order of all items of sorted runs, as (run, place in the run), by a loser tree.

    Every inner node keeps the run that lost there, so the next winner is found
    by replaying only the path of the last one.  Of equal items, that of the
    earlier run comes first.
    """
    count = len(runs)
    places = [0] * count

    def ahead(a: int, b: int) -> bool:
        if places[a] == len(runs[a]) or places[b] == len(runs[b]):
            return places[a] < len(runs[a])
        left, right = runs[a][places[a]], runs[b][places[b]]
        return left < right or (left == right and a < b)

    winners, losers = [0] * count + list(range(count)), [0] * count
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if ahead(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    for _ in range(sum(map(len, runs))):
        yield best, places[best]
        places[best] += 1
        node = (best + count) // 2
        while node:
            if ahead(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2
