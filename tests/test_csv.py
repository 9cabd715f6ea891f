"""Headed CSV folders read back exactly what was written."""

import datetime as dt

from pathlib import Path

from helpers import rows
from paysight.sources.csv_files import read_csv, write_csv

SCHEMA = "id bigint, title string, at timestamp_ntz, n int"

# Made-up text with the awkward cases: quotes, commas, outer spaces, a tab,
# a line break, non-ASCII text and NULLs.
ROWS = [
    (1, 'He said "hi", twice', dt.datetime(2024, 1, 2, 3, 4, 5), 1),
    (2, "  padded  ", dt.datetime(2024, 1, 2, 3, 4, 5, 250000), None),
    (3, "tab\there", None, 3),
    (4, "line\nbreak", dt.datetime(2024, 1, 2), 4),
    (5, "データサイエンティスト", dt.datetime(2024, 1, 2), 5),
    (6, None, dt.datetime(2024, 1, 2), 6),
    (7, "NA", dt.datetime(2024, 1, 2), 7),
    (8, "x" * 1800, dt.datetime(2024, 1, 2), 8),
    (9, "", dt.datetime(2024, 1, 2), 9),
]


def test_round_trip_with_schema(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    path = str(tmp_path / "out")
    write_csv(df, path)
    assert rows(read_csv(spark, path, df.schema)) == rows(df)


def test_round_trip_with_inferred_types(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in back.schema.fields][:2] == ["int", "string"] or \
        [f.dataType.simpleString() for f in back.schema.fields][:2] == ["bigint", "string"]
    assert sorted(r.title for r in back.collect() if r.title) == sorted(r[1] for r in ROWS if r[1])


def test_fields_are_quoted_where_needed(spark, tmp_path):
    path = tmp_path / "out"
    write_csv(spark.createDataFrame([r for r in ROWS if r[0] in (1, 2, 3, 6)], SCHEMA).coalesce(1), str(path))
    texts = sorted((p.read_text() for p in Path(path).glob("part-*")), key=len)
    assert texts == [
        "id,title,at,n\n",
        "id,title,at,n\n"
        '1,"He said ""hi"", twice",2024-01-02 03:04:05,1\n'
        '2,"  padded  ",2024-01-02 03:04:05.25,\n'
        "3,tab\there,,3\n"
        "6,,2024-01-02 00:00:00,6\n",
    ]


def test_an_empty_table_keeps_its_columns(spark, tmp_path):
    df = spark.createDataFrame([], SCHEMA)
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), df.schema)
    assert back.columns == df.columns and back.count() == 0


def test_files_with_another_column_order_line_up(spark, tmp_path):
    folder = tmp_path / "a folder+more"
    folder.mkdir()
    (folder / "one.csv").write_text("first,second\na,b\n")
    (folder / "two.csv").write_text("second,first\nd,c\n")
    back = read_csv(spark, str(folder), spark.createDataFrame([], "first string, second string").schema)
    assert rows(back) == [("a", "b"), ("c", "d")]


def test_a_large_partition_is_written_to_several_files(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA).coalesce(1)
    path = tmp_path / "out"
    write_csv(df, str(path), rows_per_file=4)
    starts = [f.read_text().splitlines()[0] for f in path.glob("part-*")]
    # Three files for nine rows, and the one that holds the header alone.
    assert starts == ["id,title,at,n"] * 4
    assert rows(read_csv(spark, str(path), df.schema)) == rows(df)


def test_each_file_has_its_header_after_a_filter(spark, tmp_path):
    """Files are cut by the rows that are written, not by those that were read."""
    df = spark.range(0, 1_000, 1, 2).filter("id % 7 = 3").selectExpr("id", "id % 5 AS n")
    path = str(tmp_path / "out")
    write_csv(df, path, rows_per_file=10)
    assert len(list(Path(path).glob("part-*"))) == 17
    assert rows(read_csv(spark, path, df.schema)) == rows(df)
