import pytest

from reviewlens.plans import reviews as jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_round_trip_is_exact(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    back = jobs.csv_round_trip(spark, root)
    src = spark.read.parquet(f"{root}/store_reviews.parquet")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    from reviewlens.sources.files import read_csv_table, write_csv_table
    # made-up review texts chosen to stress CSV quoting
    rows = [("a", ""), ("b", None), ("c", ' lead, "quoted"\nline\\n end '), ("d", "日本語 ’ 😀"),
            ("e", "\\N-like but not null"), ("f", "\\N"), ("g", "\\\\N")]
    df = spark.createDataFrame(rows, "k string, v string")
    write_csv_table(df, str(tmp_path / "x"))
    back = read_csv_table(spark, str(tmp_path / "x"), "k string, v string")
    assert sorted(back.collect()) == sorted(df.collect())
