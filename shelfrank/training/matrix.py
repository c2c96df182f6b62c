"""The persisted interaction matrix and its mappings between ids and dense codes."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.ranking import add_row_numbers
from shelfrank.session import JobPool
from shelfrank.sources.tables import Table

ENTITIES = ("user", "product")


class InteractionMatrix:
    """A sparse user-by-product matrix stored in ``folder``. An id's code is its zero-based index in sorted order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._maps = {
            entity: Table(spark, f"{folder}/{entity}_codes") for entity in ENTITIES
        }
        self._cells = Table(spark, f"{folder}/matrix")

    def write_codes(self, pairs: DataFrame) -> list[int]:
        """Write both id-to-code mappings for ``pairs`` and return the user and product counts."""

        def write_mapping(entity: str) -> int:
            ids = pairs.select(f"{entity}_id").distinct()
            codes, count = add_row_numbers(ids, [f"{entity}_id"], f"{entity}_code")
            self._maps[entity].replace(codes)
            return count

        with JobPool(self._spark) as pool:
            return list(pool.map(write_mapping, ENTITIES))

    def write(self, pairs: DataFrame) -> DataFrame:
        """Write the mappings, the shape and one cell per pair, keeping all columns. Scans ``pairs`` three times."""
        shape = self.write_codes(pairs)
        encoded = pairs.join(self.codes("product"), "product_id").join(
            self.codes("user"), "user_id"
        )
        cells = encoded.withColumn("strength", encoded["strength"].cast("double"))
        return self._cells.replace(
            cells.select("user_code", "product_code", *pairs.columns),
            note={"shape": shape},
        )

    def codes(self, entity: str) -> DataFrame:
        """Read the ``<entity>_id`` to ``<entity>_code`` mapping for users or products."""
        return self._maps[entity].read()

    def cells(self) -> DataFrame:
        """Read the non-empty cells of the matrix."""
        return self._cells.read()

    def shape(self) -> tuple[int, int]:
        """Return the matrix shape as ``(n_users, n_products)``."""
        (metadata,) = self._cells.notes()
        return tuple(metadata["shape"])
