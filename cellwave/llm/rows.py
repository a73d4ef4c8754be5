"""Row utilities shared by the corpus operators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, xxhash64

from cellwave.functions import named, quoted

# Words are split on ASCII whitespace, which is what \s matches on the JVM.
WORDS_EXPR = r"array_remove(split(coalesce(text, ''), '\\s'), '')"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pack_rows(rows: DataFrame, **columns: str) -> DataFrame:
    """Nest each row in a ``row`` struct and add working columns without name collisions."""
    return rows.select(struct("*").alias("row"), *named(columns))


def unpack_rows(packed: DataFrame) -> DataFrame:
    """Restore the original columns nested by ``pack_rows``, dropping the working columns."""
    return packed.select("row.*")


def deduplicate_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id, chosen by content hash. All rows with a null id are kept.

    Checks for duplicate ids first to avoid shuffling a table whose ids are already unique.
    """
    ids = rows.select(*named(id=quoted(id_column))).filter("id IS NOT NULL")
    if ids.groupBy("id").count().filter("count > 1").count() == 0:
        return rows
    packed = pack_rows(rows, id=quoted(id_column))
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(xxhash64(to_json("row")))
    )
    deduplicated = (
        packed.filter("id IS NOT NULL")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return unpack_rows(deduplicated).union(unpack_rows(packed.filter("id IS NULL")))
