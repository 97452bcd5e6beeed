"""CSV texts cut into ranges against Python's CSV reader, over odd records and
every chunk size from a few bytes on."""

import csv
import io
import random

import pytest

from talentlake.sources.csvtext import csv_records, read_csv_texts

HEADER = "job_id,title,note"
# made-up records: quotes, breaks and commas inside values, short and empty ones
RECORDS = [
    '1,plain,x', '2,"a, b","say ""hi"""', '3,"line\nbreak","crlf\r\nkept"', '4,,""', '5', '"",,', ' 6 , padded ,\\n back\\slash', '7,"ends with quote""","\n"',
    '8,é哈哈,"ü\n""\n"""', 'null,N/A,"é"', '9,"""",""""""', '10,\ufdd01,"\ufdd00\n"', '',
]


def texts(seed):
    rng = random.Random(seed)
    out = []
    for i in range(6):
        rows = [HEADER] + [rng.choice(RECORDS) for _ in range(rng.randrange(0, 40))]
        end = rng.choice(["\n", "\r\n"])
        out.append((f"/lake/raw/{i}.csv", end.join(rows) + rng.choice(["", end])))
    return out


def plain(text):
    rows = list(csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL))
    return [tuple(r + [None] * (3 - len(r))) for r in rows[1:] if r]


@pytest.mark.parametrize("chunk", [3, 17, 64, 1 << 20])
def test_every_value_is_kept(spark, chunk):
    files = texts(chunk)
    got = read_csv_texts(spark.createDataFrame(files, "path string, content string"), chunk)
    assert got.columns == HEADER.split(",")
    assert sorted(map(tuple, got.collect()), key=str) == sorted((r for _, t in files for r in plain(t)), key=str)


def test_a_large_file_is_parsed_by_several_tasks(spark):
    from pyspark.sql import functions as F

    content = HEADER + "\n" + "\n".join(f'{i},"two\nlines",{"x" * 50}' for i in range(20_000))
    files = spark.createDataFrame([("/a.csv", content)], "path string, content string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the file is small
    parts = csv_records(files, 20_000).groupBy(F.spark_partition_id()).count().collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in parts) == 20_001 and len(parts) > 1


def test_no_files(spark):
    assert read_csv_texts(spark.createDataFrame([("/a.csv", None)], "path string, content string")) is None
