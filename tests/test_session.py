"""Session settings that the jobs apply."""

from __future__ import annotations

from farelake.session import configure

SPLIT = "spark.sql.files.maxPartitionBytes"


def test_splits_are_small_unless_a_size_was_chosen(spark):
    before = spark.conf.get(SPLIT)
    try:
        spark.conf.unset(SPLIT)
        configure(spark)
        assert spark.conf.get(SPLIT) == f"{16 << 20}b"
        spark.conf.set(SPLIT, "64m")
        configure(spark)
        assert spark.conf.get(SPLIT) == "64m"
    finally:
        spark.conf.set(SPLIT, before)


def test_partitioned_writes_do_not_sort_the_rows(spark, tmp_path):
    configure(spark)
    spark.sql(f"CREATE TABLE written_months (id BIGINT, month BIGINT) USING parquet PARTITIONED BY (month) LOCATION '{tmp_path}'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO written_months SELECT id, id % 3 FROM range(9)").first()[0]
    finally:
        spark.sql("DROP TABLE written_months")
    assert "WriteFiles" in plan and "Sort" not in plan
