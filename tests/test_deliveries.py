"""Deliveries of unknown layout: column types, filled and distinct values (all lines made up)."""

from pyspark.sql import functions as F

from reelstat.schemas import MOVIE_GENRES
from reelstat.sources.csv_io import csv_to_parquet, delivery_profile, read_csv_inferred

LINES = '''1,2147483648,1.5,2020-01-31,"a, ""b""\nc",,007,x
-2,5,NaN,2020-02-30T10:00:00Z," a",,1e5,
,5,2,2020-01-01T10:00:00.5+03:00,A,"",.5,x
'''


def test_each_column_gets_the_first_type_that_fits(spark, tmp_path):
    (tmp_path / "one.csv").write_text(LINES)
    (tmp_path / "none.csv").write_text("")
    found = delivery_profile(spark, {"one": str(tmp_path / "one.csv"), "none": str(tmp_path / "none.csv")}).collect()
    assert [tuple(row) for row in found] == [
        ("one", 0, "int", 2, 2),
        ("one", 1, "bigint", 3, 2),
        ("one", 2, "double", 3, 3),
        # there is no 30 February
        ("one", 3, "string", 3, 3),
        ("one", 4, "string", 3, 3),
        ("one", 5, "string", 0, 0),
        ("one", 6, "double", 3, 3),
        ("one", 7, "string", 2, 1),
    ]


def test_short_and_long_values_are_told_apart(spark, tmp_path):
    # texts of 15 to 17 bytes, one of them with fewer characters, and forms that only look like numbers
    texts = ["a" * 15, "a" * 16, "a" * 17, "é" * 8, "é" * 7 + "e", "", "a" * 16, "a" * 15]
    numbers = ["1.", ".5e3", "+12", "1e5", "-0.", "", "1.", "12"]
    wrong = ["1.2.3", "12e", ".", "1e5x", "", "12", "1.5", "e5"]
    (tmp_path / "long.csv").write_text("".join(f"{','.join(row)}\n" for row in zip(texts, numbers, wrong, strict=True)))
    found = delivery_profile(spark, {"long": str(tmp_path / "long.csv")}).collect()
    assert [tuple(row)[1:] for row in found] == [(0, "string", 7, 5), (1, "double", 7, 6), (2, "string", 7, 7)]


def test_inferred_read_types_the_columns(spark, tmp_path):
    (tmp_path / "one.csv").write_text(LINES.replace("02-30", "02-28"))
    table = read_csv_inferred(spark, str(tmp_path / "one.csv"), ["id", "big"])
    assert table.dtypes[:4] == [("id", "int"), ("big", "bigint"), ("_c2", "double"), ("_c3", "timestamp")]
    rows = table.collect()
    assert [row.id for row in rows] == [1, -2, None]
    assert rows[0]._c4 == 'a, "b"\nc' and rows[2]._c3.microsecond == 500_000


def test_conversion_counts_rows_while_it_writes_them(spark, tmp_path):
    folder = tmp_path / "several"
    folder.mkdir()
    # repeated rows, empty fields, a line break and a record that is cut short
    (folder / "a.csv").write_text('1,Drama\n1,Drama\n,\n2,"a\nb"\n')
    (folder / "b.csv").write_text("3\n")
    (tmp_path / "none.csv").write_text("")
    sources = {"several": str(folder), "none": str(tmp_path / "none.csv")}
    schemas = dict.fromkeys(sources, MOVIE_GENRES)
    spark.sparkContext.setJobGroup("conversion", "CSV to Parquet")
    try:
        found = csv_to_parquet(spark, sources, str(tmp_path / "out"), schemas)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("conversion")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {tuple(row) for row in found.collect()} == {("several", 5), ("none", 0)}
    assert len(jobs) <= len(sources)
    written = spark.read.parquet(str(tmp_path / "out" / "several.parquet"))
    assert written.count() == 5 and written.where(F.col("movie_id") == 1).count() == 2
