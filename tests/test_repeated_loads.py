"""Jobs that run again into a folder they have used before."""

from kvartal.plans import tables, training


def _rows(df):
    return sorted(df.select("url_id", "price", "total_meters", "author").collect(), key=str)


def test_every_day_of_a_kept_folder_counts(spark, odd, scratch):
    days = [r[0] for r in tables.landed_files(spark, odd).where("segment in ('1', '2', '3')").select("landed_day").distinct().orderBy("landed_day").collect()][-2:]
    before = {r[0] for r in spark.read.parquet(f"{odd}/listing_store.parquet").select("url_id").collect()}
    alone = [{r[0] for r in _rows(tables.load_daily_listing_batch(spark, odd, day, out_dir=f"{scratch}/{i}"))} - before for i, day in enumerate(days)]
    for day in days:
        both = _rows(tables.load_daily_listing_batch(spark, odd, day, out_dir=f"{scratch}/both"))
    assert {r[0] for r in both} - before == alone[0] | alone[1]
    assert alone[1] - alone[0]
    assert _rows(tables.load_daily_listing_batch(spark, odd, days[1], out_dir=f"{scratch}/both")) == both


def test_upsert_builds_on_the_last_version(spark, odd, scratch):
    first = _rows(tables.upsert_raw_listings(spark, odd, out_dir=scratch))
    assert _rows(tables.upsert_raw_listings(spark, odd, out_dir=scratch)) == first


def test_training_table_is_replaced(spark, odd, scratch):
    first = training.build_training_set(spark, odd, out_dir=scratch)
    second = training.build_training_set(spark, odd, out_dir=scratch)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)
