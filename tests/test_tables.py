"""Table layout: namespaces by layer and environment, versioned rewrites."""

from adtrail.sources.tables import TableStore, VersionedTable


def test_dev_environment_routes_every_model_to_one_namespace():
    dev = TableStore("/w", env="dev")
    prod = TableStore("/w", env="prod")
    assert dev.path("gold", "t") == "/w/dev/t" and dev.path("raw", "t") == "/w/raw/t"
    assert prod.path("silver", "t") == "/w/silver/t"


def test_versioned_table_reads_latest_complete_version(spark, scratch):
    table = VersionedTable(f"{scratch}/t")
    assert table.read(spark) is None
    table.write(spark.createDataFrame([(1,)], "x int"), 0)
    table.write(spark.createDataFrame([(2,)], "x int"), 1)
    assert [r.x for r in table.read(spark).collect()] == [2]
    assert table.versions(spark) == [0, 1]
