"""Stored tables are found again where the default file system is not the
local disk."""

from __future__ import annotations

from dimsmith.sources.sinks import VersionedTable, read_if_exists


def test_committed_table_is_found_on_a_mounted_file_system(spark, scratch):
    # viewfs is a file system that only Spark's readers can open.
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("fs.viewfs.mounttable.store.link./tables", f"file://{scratch}")
    default = hadoop.get("fs.defaultFS")
    hadoop.set("fs.defaultFS", "viewfs://store/")
    try:
        VersionedTable(spark, "/tables/wh", "t", "id bigint").commit(spark.range(3), "2022-10-01")
        assert VersionedTable(spark, "/tables/wh", "t", "id bigint").current().count() == 3
        assert read_if_exists(spark, "/tables/none", "id bigint") is None
    finally:
        hadoop.set("fs.defaultFS", default)
