"""Export tables as CSV files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfrank.ingest.raw_load import MANIFEST, RawFile
from shelfrank.session import JobPool
from shelfrank.sources import csv_files, files
from shelfrank.sources.tables import Table


def export_csv(df: DataFrame, path: str) -> Table:
    """Write UTF-8 CSV files with a header, replacing any previous export at ``path`` once the write completes.

    On the returned table, ``folders()`` gives the output folder and ``read()`` reads the files with the schema of
    ``df``. All values round-trip, except that empty strings are read back as null.
    """
    export = Table(df.sparkSession, path, "csv", csv_files.get_write_options(df))
    export.replace(df)
    return export


def export_delivery(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Export raw tables, keyed by name, to a new folder that ``load_raw_tables`` can fully load with ``multiline``.

    File names and headers come from the manifest. The folder is published only after all tables are written.
    """
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")

    def write_table(entry: RawFile) -> None:
        df = _restore_header_names(tables[entry.table_name], entry)
        df.write.save(
            f"{staging_dir}/{entry.file_name}", "csv", **csv_files.get_write_options(df)
        )

    with files.drafted(spark, folder) as staging_dir, JobPool(spark) as pool:
        list(
            pool.map(
                write_table, [entry for entry in MANIFEST if entry.table_name in tables]
            )
        )


def column_digests(
    tables: Mapping[str, DataFrame], typed_like: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute statistics per raw table and source column, for checking that a copy matches the original.

    Counts rows, nulls and multiline values. Columns that are strings or integers in ``typed_like`` have a canonical
    string form, so they also get a ``checksum``: the sum of the first 32 bits of each value's MD5.
    """

    def compute_digests(entry: RawFile) -> DataFrame:
        def build_stats_expr(name: str, source_type: str) -> str:
            text = f"CAST(`{name}` AS STRING)"
            hash_sum = f"coalesce(sum(CAST(conv(left(md5({text}), 8), 16, 10) AS DECIMAL(28))), 0)"
            checksum = (
                f"CAST({hash_sum} % {1 << 63} AS BIGINT)"
                if source_type in ("string", "bigint")
                else "BIGINT(NULL)"
            )
            return f"""struct('{name}' AS column_name, count(*) AS row_count, count_if({text} IS NULL) AS null_count,
                              count_if({text} RLIKE r'[\\r\\n]') AS multiline_count, {checksum} AS checksum)"""

        stats_exprs = (
            build_stats_expr(*column)
            for column in _restore_header_names(
                typed_like[entry.table_name], entry
            ).dtypes
        )
        df = _restore_header_names(tables[entry.table_name], entry)
        stats_df = df.selectExpr(f"array({', '.join(stats_exprs)}) AS each")
        return stats_df.selectExpr(
            f"'{entry.table_name}' AS table_name", "inline(each)"
        )

    return reduce(
        DataFrame.union,
        (compute_digests(entry) for entry in MANIFEST if entry.table_name in tables),
    )


def _restore_header_names(df: DataFrame, entry: RawFile) -> DataFrame:
    return df.selectExpr(
        *(
            f"{entry.renamed.get(name, name)} AS `{name}`"
            for name in entry.header.split(",")
        )
    )
