"""Merging the files that repeated appends leave."""

from pyspark.sql import functions as F

from reviewlens.plans import refresh
from reviewlens.sources import store
from reviewlens.sources.tables import Tables


def files(wh):
    return sum(len(store.file_sizes(wh.spark, path)) for path in wh.tables()["reviews"])


def test_compacted_table_keeps_every_row(spark, odd):
    rows, found = Tables(spark, odd).store_reviews, refresh.compact_reviews(spark, odd)
    assert found.columns == rows.columns
    assert found.exceptAll(rows).count() == rows.exceptAll(found).count() == 0


def test_files_depend_on_data_and_not_on_appends(spark, odd, tmp_path, monkeypatch):
    rows = Tables(spark, odd).store_reviews
    wh = refresh.Warehouse(spark, str(tmp_path / "wh"))
    for part in range(12):
        refresh.write_all(wh, {}, appends={"reviews": rows.where(F.crc32("review_id") % 12 == part)})
    before = wh.held()
    assert files(wh) >= 12
    assert refresh.compact(wh, "reviews") and files(wh) == 1
    assert not refresh.compact(wh, "reviews")
    # a reader that started earlier still finds its files
    assert before.read("reviews").count() == wh.read("reviews").count() == rows.count()

    # rows that another job appends during the merge stay
    for part in range(3):
        refresh.write_all(wh, {}, appends={"reviews": rows.limit(part + 1)})
    load = refresh.Warehouse.load

    def load_and_append(self, name, paths):
        monkeypatch.undo()
        refresh.write_all(refresh.Warehouse(spark, wh.folder), {}, appends={"reviews": rows.limit(7)})
        return load(self, name, paths)

    monkeypatch.setattr(refresh.Warehouse, "load", load_and_append)
    assert refresh.compact(wh, "reviews")
    assert wh.read("reviews").count() == rows.count() + 6 + 7 and files(wh) == 2


def test_totals_survive_compaction(spark, odd, tmp_path):
    t = Tables(spark, odd)
    wh = refresh.seed_warehouse(spark, t, str(tmp_path / "wh"))
    refresh.incremental_refresh(spark, t, wh)
    refresh.write_all(wh, {}, appends={"reviews": t.store_reviews.limit(0)})
    refresh.compact(wh, "reviews", file_bytes=1 << 30)
    refresh.incremental_refresh(spark, t, wh)
    summed = wh.read("product_summary").groupBy().sum("reviews").first()[0]
    assert summed == wh.read("reviews").count()
