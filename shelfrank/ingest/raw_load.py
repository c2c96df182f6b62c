"""Load a folder of source CSV files into raw tables.

Raw tables have only string columns, so no value can fail a load; columns are cast to their types in staging.
"""

import csv
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from shelfrank.functions.expressions import create_small_dataframe
from shelfrank.session import JobPool
from shelfrank.sources import csv_files
from shelfrank.sources.namespace import Namespace
from shelfrank.sources.scratch import cached

log = logging.getLogger(__name__)

REPORT_SCHEMA = "file_name string, table_name string, status string, rows_loaded bigint, rows_rejected bigint"


@dataclass(frozen=True)
class RawFile:
    """A source file, its target raw table and its expected header."""

    file_name: str
    table_name: str
    header: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    def columns_for(self, header: str) -> list[str]:
        """Map the file's actual header to table column names. Unexpected fields are named by position."""
        expected = set(self.header.split(","))
        columns = []
        for position, name in enumerate(next(csv.reader([header])) or [""], start=1):
            columns.append(
                self.renamed.get(name, name)
                if name in expected
                else f"field_{position}"
            )
            expected.discard(name)
        if expected:
            log.warning(
                "the header of %s lacks: %s",
                self.file_name,
                ", ".join(sorted(expected)),
            )
        return columns


USERS_FILE = RawFile(
    "users_data.csv",
    "users",
    "user_id,user_name,age,gender,country,registration_date,premium",
)
PRODUCTS_FILE = RawFile(
    "products_data.csv",
    "products",
    "product_id,category,brand,price,rating,stock,created_at",
)
EVENTS_FILE = RawFile(
    "events_data.csv",
    "events",
    "event_id,user_id,product_id,event_type,timestamp,session_id,device",
    renamed={"timestamp": "event_time"},
)
ORDERS_FILE = RawFile(
    "orders_data.csv",
    "orders",
    "order_id,user_id,product_id,quantity,price,purchase_date",
)
MARKETING_FILE = RawFile("marketing_data.csv", "marketing", "campaign,channel,discount")
MANIFEST = (USERS_FILE, PRODUCTS_FILE, EVENTS_FILE, ORDERS_FILE, MARKETING_FILE)


def load_raw_tables(
    folder: str,
    target: Namespace,
    manifest: Sequence[RawFile] = MANIFEST,
    multiline: bool = False,
) -> DataFrame:
    """Overwrite one raw table per file in ``folder``, and report the loaded and rejected row counts.

    A source may also be a folder of part files. Records with the wrong field count or invalid quoting go to the table
    ``<name>_rejected``. A missing or empty file is reported as skipped, and its table is left unchanged. Each record is
    one line, unless ``multiline`` allows line breaks in quoted fields.
    """
    target.open()
    with JobPool(target.spark) as pool:
        futures = [
            pool.submit(_load, f"{folder}/{entry.file_name}", entry, target, multiline)
            for entry in manifest
        ]
    return create_small_dataframe(
        target.spark, [future.result() for future in futures], REPORT_SCHEMA
    )


def _load(path: str, entry: RawFile, target: Namespace, multiline: bool) -> dict:
    report = {"file_name": entry.file_name, "table_name": entry.table_name}
    header = csv_files.read_first_line(target.spark, path)
    if header is None:
        log.warning("skipped %s: it is missing or empty", entry.file_name)
        return report | {"status": "skipped", "rows_loaded": 0, "rows_rejected": 0}
    columns = entry.columns_for(header)
    if multiline:
        records = csv_files.scan_records(target.spark, path, columns)
    else:
        lines = csv_files.filter_data_lines(
            csv_files.scan_lines(target.spark, path), header
        )
        records = lines.withColumn(
            "fields", csv_files.try_split_fields("line_text", columns)
        )

    def write_and_count(table_name: str, df: DataFrame) -> int:
        observation = Observation()
        target.store(table_name, df.observe(observation, expr("count(*) AS n")))
        return observation.get["n"]

    corrupt_record_expr = (
        "IF(fields IS NULL, struct(file_path, line_text), NULL) AS _fault"
    )
    # Flatten before caching: Spark compresses flat columns, whereas a struct takes several times the size of its text.
    with cached(records.selectExpr("fields.*", corrupt_record_expr)) as df:
        rows_rejected = write_and_count(
            f"{entry.table_name}_rejected",
            df.filter("_fault IS NOT NULL").select("_fault.*"),
        )
        rows_loaded = write_and_count(
            entry.table_name, df.filter("_fault IS NULL").drop("_fault")
        )
    return report | {
        "status": "loaded",
        "rows_loaded": rows_loaded,
        "rows_rejected": rows_rejected,
    }
