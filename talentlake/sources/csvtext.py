"""CSV files that are held as whole texts, one per row.

A text is cut into ranges at record ends, so several tasks parse a large file.
A line break ends a record only outside quotes, which depends on every quote
before it.  Each chunk is therefore looked at twice over: where its first record
ends if it starts outside quotes, and where if it starts inside.  Counting the
quotes of the chunks before it then tells which of the two holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.sources.tables import NO_NULL_TEXT

CHUNK_BYTES = 4 << 20
# A code point that Unicode keeps out of texts; should one stand there anyway, a
# following 0 tells it from the mark of a record end, which a 1 follows.
MARK = "\ufdd0"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _begin(data: Column, chunk: Column, size: int) -> Column:
    """Byte offset of a chunk, moved behind a character that it would cut."""
    rest = F.regexp_extract(F.hex(F.substring(data, chunk * size + 1, F.lit(3))), "^(?:[89AB].)*", 0)
    return (chunk * size + F.length(rest) / 2).cast("int")


def _cut(data: Column, begin: Column, end: Column) -> Column:
    return F.substring(data, begin + 1, end - begin).cast("string")


def _first_end(segments: Column, inside: int) -> Column:
    """Bytes up to and with the first line break outside quotes, null without
    one; ``segments`` are the texts between quotes."""

    def end(place: Column) -> Column:
        before = F.octet_length(F.array_join(F.slice(segments, F.lit(1), place - 1), '"')) + F.when(place > 1, 1).otherwise(0)
        return F.when(place > 0, before + F.octet_length(F.substring_index(F.get(segments, place - 1), "\n", 1)) + 1)

    breaks = F.transform(segments, lambda x, i: (i % 2 == inside) & F.contains(x, F.lit("\n")))
    return _once(F.array_position(breaks, F.lit(True)).cast("int"), end)


def record_ranges(content: Column, chunk_bytes: int = CHUNK_BYTES) -> Column:
    """``content`` as an array of texts that each hold whole records and, but
    for longer records, about ``chunk_bytes`` bytes."""
    data = content.cast("binary")
    chunks = F.sequence(F.lit(0), F.greatest(F.ceil(F.length(data) / chunk_bytes).cast("int") - 1, F.lit(0)))

    def look(i: Column) -> Column:
        def ends(begin: Column, segments: Column) -> Column:
            found = [(begin + _first_end(segments, inside)).alias(f"end{inside}") for inside in (0, 1)]
            return F.struct((F.size(segments) - 1).alias("quotes"), *found)

        text = lambda begin: F.split(_cut(data, begin, _begin(data, i + 1, chunk_bytes)), '"', -1)
        return _once(_begin(data, i, chunk_bytes), lambda begin: _once(text(begin), lambda segments: ends(begin, segments)))

    def follow(known: Column, chunk: Column) -> Column:
        end = F.when(known["quotes"] % 2 == 0, chunk["end0"]).otherwise(chunk["end1"])
        ends = F.when(end.isNull(), known["ends"]).otherwise(F.concat(known["ends"], F.array(end)))
        return F.struct((known["quotes"] + chunk["quotes"]).alias("quotes"), ends.alias("ends"))

    none = F.struct(F.lit(0).alias("quotes"), F.array().cast("array<int>").alias("ends"))
    ends = F.aggregate(F.transform(chunks, look), none, follow)["ends"]
    ends = F.array_distinct(F.concat(F.array(F.lit(0)), ends, F.array(F.length(data))))
    return _once(ends, lambda ends: F.transform(F.slice(ends, F.lit(1), F.size(ends) - 1), lambda begin, i: _cut(data, begin, F.get(ends, i + 1))))


def _records(text: Column) -> Column:
    """The records of a range: cut at line breaks outside quotes."""
    segments = F.split(F.replace(text, F.lit(MARK), F.lit(MARK + "0")), '"', -1)
    marked = F.transform(segments, lambda x, i: F.when(i % 2 == 0, F.replace(x, F.lit("\n"), F.lit(MARK + "1"))).otherwise(x))
    return F.split(F.array_join(marked, '"'), MARK + "1", -1)


def _fields(record: Column, width: int) -> Column:
    """The values of a record; an empty field is NULL without quotes and empty
    text with them, missing ones at the end are NULL."""
    names = [f"c{i}" for i in range(width)]
    options = {"escape": '"', "multiLine": "true", "nullValue": NO_NULL_TEXT}
    row = F.from_csv(record, ", ".join(f"{n} string" for n in names), options)
    return F.array(*[row[n] for n in names])


def csv_records(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of all ``files`` (path, content) as text: ``path``, ``record``
    and ``header`` (whether it is its file's first record).  Empty lines are no
    records; a null content has none."""
    ranges = files.where("content is not null").select("path", F.posexplode(record_ranges(F.col("content"), chunk_bytes)).alias("range", "text"))
    spread = ranges.repartition("path", "range")
    found = spread.select("path", "range", F.posexplode(_records(F.col("text"))).alias("place", "record"))
    record = F.replace(F.regexp_replace("record", "\r$", ""), F.lit(MARK + "0"), F.lit(MARK))
    return found.select("path", record.alias("record"), ((F.col("range") == 0) & (F.col("place") == 0)).alias("header")).where("record != ''")


def read_csv_texts(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame | None:
    """One text column per name in the header that all ``files`` share, every
    value kept byte for byte; None without files."""
    records = csv_records(files, chunk_bytes)
    first = records.where("header").orderBy("path").first()
    if first is None:
        return None
    spark = files.sparkSession
    most = first["record"].count(",") + 1
    names = [n for n in spark.range(1).select(_fields(F.lit(first["record"]), most)).first()[0] if n is not None]
    values = _fields(F.col("record"), len(names))
    return records.where("not header").select(values.alias("v")).select(*[F.col("v")[i].alias(n) for i, n in enumerate(names)])
