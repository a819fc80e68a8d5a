"""CSV files with line breaks in fields, read in many splits and in one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalized
from tillroll.sources import csv as csv_io
from tillroll.sources.csv_records import csv_records


def made_up_fields(seed: int, count: int) -> list[tuple]:
    """Made-up rows whose fields hold quotes, commas, line breaks and accents."""
    pick = random.Random(seed)
    parts = ["a", "b,", '"', '""', "\n", "\r\n", "\n\n", "é", "plain text", "NA", " "]
    return [(f"{i}", "".join(pick.choice(parts) for _ in range(pick.randrange(7))) + "x",
             pick.choice(["", "end", 'say "hi"\nthere'])) for i in range(count)]


def quoted(value: str) -> str:
    return '"' + value.replace('"', '""') + '"' if any(c in value for c in '",\r\n') else value


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_many_splits_give_the_same_rows(spark, tmp_path, line_end, encoding):
    for n in range(2):
        rows = [('id', 'long "name"', "last\nline"), *made_up_fields(n, 400)]
        text = line_end.join(",".join(map(quoted, row)) for row in rows)
        (tmp_path / f"{n}.csv").write_bytes((text + line_end * (n + 1)).encode(encoding))
    expected = [(i, name, note or None) for n in range(2) for i, name, note in made_up_fields(n, 400)]
    for size in ("300b", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        try:
            read = csv_io.read_csv(spark, str(tmp_path), multi_line=True, encoding=encoding, ordinal=True)
            found = read.collect()
            splits = {(r._ordinal.file, r._ordinal.start) for r in found}
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert read.columns[:3] == ["id", 'long "name"', "last\nline"]
        assert normalized([tuple(r)[:3] for r in found]) == normalized(expected)
        places = [(r._ordinal.file, r._ordinal.start, r._ordinal.row, int(r.id)) for r in found]
        assert [p[3] for p in sorted(places)] == [*range(400), *range(400)]
        assert size != "300b" or len(splits) > 20


def test_an_open_quote_ends_with_its_file(spark, tmp_path):
    for n in range(12):  # several files to a task
        (tmp_path / f"{n}.csv").write_text(f'name\n{n}a\n"{n}b\n\n{n}c\r\n' if n % 3 else f"name\r\n{n}a\r\n")
    expected = [f"{n}a" for n in range(12)] + [f'"{n}b\n\n{n}c' for n in range(12) if n % 3]
    assert sorted(r.record for r in csv_records(spark, str(tmp_path)).collect()) == sorted(expected)


def test_lines_of_one_split_are_parsed_by_many_tasks(spark, tmp_path):
    (tmp_path / "0.csv").write_text("name\n" + "".join(f"{n}\n" for n in range(1000)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = csv_records(spark, str(tmp_path)).where("start = 0").withColumn("task", F.spark_partition_id())
        counts = sorted(r["count"] for r in found.groupBy("task").count().collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(counts) == 4 and sum(counts) > 200 and counts[-1] < 2 * counts[0]
