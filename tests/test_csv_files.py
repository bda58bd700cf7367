"""CSV files read in ranges and written one per name."""

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from thematica.sources import tables
from thematica.sources.csvfiles import csv_records
from thematica.sources.export import quoted_record
from thematica.sources.textfiles import write_named_files


def made_up_cell(rng):
    """Cells with everything that quoting has to protect, made up for the test."""
    pieces = ["a", "NA", "null", " ", ",", '"', '""', "\n", "\n\n", "\r\n", "\\", "é😀", " ", "'", "x" * 50]
    return "".join(rng.choice(pieces) for _ in range(rng.randrange(6)))


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_ranges_of_a_file_give_the_records_of_a_csv_reader(spark, tmp_path, ending):
    rng, want = random.Random(5), {}
    for name, rows in (("a.csv", 400), ("b.csv", 3), ("c.csv", 0)):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, quoting=csv.QUOTE_MINIMAL if name == "b.csv" else csv.QUOTE_ALL,
                                lineterminator=ending)
            writer.writerows([made_up_cell(rng) for _ in range(1 + rng.randrange(4))] for _ in range(rows))
            if name == "a.csv":
                # One record longer than several ranges, then an empty line.
                writer.writerow(["long\n" * 2000, 'end"'])
                out.write(ending + "last,one")
        with open(tmp_path / name, newline="", encoding="utf-8") as rows:
            want |= {(name, i): r for i, r in enumerate(csv.reader(rows), 1)}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        records = csv_records(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    got = {(os.path.basename(r["file"]), r["record_no"]): r["fields"] for r in records.collect()}
    assert got == want


def test_odd_headings_and_records(spark, tmp_path):
    """Texts made up for the test."""
    files = {
        "broken.csv": 'URL,"two\nlines",extraction,extraction\r\nu1,x,"a ""b"",\nc",no\r\n\r\nu2\r\n,,NA,\r\n',
        "empty_first.csv": "\nurl\nu3\n",
        "heading_only.csv": "url,extraction\n",
        "numbered.csv": "record_no,report_file,URL\n7,r,u4\nx,,u5\n7,r,u4\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    table = tables.csv_table(spark, str(tmp_path), "extractions")
    assert table.columns == tables.EXTRACTION_COLUMNS
    got = [(os.path.basename(r["report_file"]), r["record_no"], r["url"], r["extraction"], r["sentence"])
           for r in table.collect()]
    assert sorted(got, key=repr) == sorted([
        ("broken.csv", 1, "u1", 'a "b",\nc', None), ("broken.csv", 3, "u2", None, None), ("broken.csv", 4, None, "NA", None),
        ("r", 7, "u4", None, None), ("", None, "u5", None, None), ("r", 7, "u4", None, None)], key=repr)


def test_lines_are_taken_apart_once_and_not_shuffled_for_their_heading(spark, tmp_path):
    (tmp_path / "a.csv").write_text('url,extraction\nu1,"a\nb"\nu2,c\n')
    plan = tables.csv_table(spark, str(tmp_path), "extractions")._jdf.queryExecution().executedPlan().toString().split("\n")
    assert not [line for line in plan if "Filter" in line and "regexp_extract_all" in line.split("FileScan")[0]]
    assert sum("regexp_extract_all" in line for line in plan) == 2
    assert not [line for line in plan if "Exchange hashpartitioning" in line]


def test_each_name_becomes_one_ordered_file(spark, tmp_path):
    rows = spark.range(2000).select(
        F.concat(F.lit("reports/"), F.col("id") % 7, F.lit(".csv")).alias("name"), "id",
        quoted_record(F.array(F.col("id").cast("string"), F.lit('a "b"\n'), F.lit(None))).alias("line"))
    write_named_files(rows.repartition(5), str(tmp_path / "out"), ["id"])
    assert os.listdir(tmp_path / "out") == ["reports"]
    for i in range(7):
        with open(tmp_path / "out" / "reports" / f"{i}.csv", newline="") as lines:
            assert list(csv.reader(lines)) == [[str(k), 'a "b"\n', ""] for k in range(i, 2000, 7)]


def test_a_failed_job_leaves_no_file(spark, tmp_path):
    broken = F.when(F.col("id") == 900, F.raise_error(F.lit("made to fail"))).otherwise(F.lit("x"))
    rows = spark.range(1000).select(F.lit("../a.csv").alias("name"), "id", broken.cast("string").alias("line"))
    with pytest.raises(Exception, match="made to fail"):
        write_named_files(rows, str(tmp_path / "out"), ["id"])
    assert not os.path.exists(tmp_path / "out") or not os.listdir(tmp_path / "out")
    write_named_files(rows.where("id < 900"), str(tmp_path / "out"), ["id"])
    assert os.listdir(tmp_path / "out") == ["a.csv"]
