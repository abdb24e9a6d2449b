"""Ad hoc queries and maintenance jobs for a stored database."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom import catalog
from tickerloom.operators import panel_views
from tickerloom.plans.database import publish_company_view
from tickerloom.plans.market import Market
from tickerloom.sources.folders import HadoopPath, VersionedFolder, get_referenced_parts
from tickerloom.sources.inputs import create_literal_df
from tickerloom.sources.tables import open_table, list_tables


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read the current version of any stored table, such as a quarantine or model table."""
    return open_table(spark, database, table).read()


def run_sql(spark: SparkSession, database: str, statement: str) -> DataFrame:
    """Run a Spark SQL query against the stored tables and the view `v_company_list`."""
    table_names = list_tables(spark, database)
    for name in table_names:
        read_table(spark, database, name).createOrReplaceTempView(name)
    if catalog.COMPANY_LIST.name in table_names:
        publish_company_view(spark, database)
    return spark.sql(statement)


def compact_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Compact a table fragmented by many appends or upserts to speed up reads."""
    stored_table = open_table(spark, database, table)
    stored_table.compact()
    return stored_table.read()


def unused_folders(spark: SparkSession, database: str) -> DataFrame:
    """List data folders not referenced by any current table, export or restore point, for a retention job to remove.

    A folder that a running job is still writing is listed too, so run this while the database is idle.
    """
    folders = {
        name: VersionedFolder(spark, database, name)
        for name in HadoopPath(spark, database).child_names()
    }
    manifests = [folder.manifest for folder in folders.values()]
    for restore_point in VersionedFolder(
        spark, database, catalog.RESTORE_POINTS
    ).manifest.values():
        manifests += [
            folders[name].manifest_at(version)
            for name, version in restore_point["versions"].items()
        ]
    referenced_parts = {
        part for manifest in manifests for part in get_referenced_parts(manifest)
    }
    unused_paths = [
        (folder.path(part),)
        for folder in folders.values()
        for part in folder.parts()
        if part not in referenced_parts
    ]
    return create_literal_df(spark, unused_paths, {"folder": "string"})


def chosen_returns(
    spark: SparkSession,
    source: str,
    symbols: tuple[str, ...],
    database: str | None = None,
) -> DataFrame:
    """Pivot the monthly returns of a small set of symbols to one column per symbol and one row per month."""
    returns = Market(spark, source, database, symbols).monthly_returns()
    return panel_views.pivot_wide(
        returns, {symbol: symbol for symbol in symbols}
    ).orderBy("trade_date")
