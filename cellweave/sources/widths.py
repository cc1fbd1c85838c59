"""Vector column widths, which are declared with the table and never inferred from its rows."""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from cellweave.assay import N_FEATURES, N_TARGETS
from cellweave.sources.tables import read_input, read_table

logger = logging.getLogger(__name__)

# Maps each vector column to its table and default width.
VECTOR_SPECS = {
    "features": ("cell_features", N_FEATURES),
    "targets": ("cell_targets", N_TARGETS),
}
WIDTH_CONF_KEY = "spark.cellweave.width.{}"

_METADATA_KEY = "width"
_WIDTH_CHECK_ROWS = 32


def declare_width(df: DataFrame, column: str, width: int) -> DataFrame:
    """Add `width` to the metadata of `column` so that it is persisted with the schema."""
    return df.withMetadata(column, df.schema[column].metadata | {_METADATA_KEY: width})


def _read_stored_width(spark: SparkSession, folder: str, column: str) -> int | None:
    try:
        schema = read_table(spark, folder, f"{VECTOR_SPECS[column][0]}.parquet").schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
    return schema[column].metadata.get(_METADATA_KEY)


def resolve_width(spark: SparkSession, folder: str, column: str) -> int:
    """Resolve a `VECTOR_SPECS` column's width from session config, then metadata, then the default.

    Vectors of any other width are considered invalid. Logs a warning if no width is declared and
    most of the table's first rows do not match the default.
    """
    conf_key, (table, default_width) = (
        WIDTH_CONF_KEY.format(column),
        VECTOR_SPECS[column],
    )
    declared_width = spark.conf.get(conf_key, None) or _read_stored_width(
        spark, folder, column
    )
    if declared_width is not None:
        return int(declared_width)
    sample = (
        read_input(spark, folder, table)
        .select(array_size(column))
        .take(_WIDTH_CHECK_ROWS)
    )
    if 2 * sample.count((default_width,)) < len(sample):
        logger.warning(
            "%s is taken as %d wide; set %s if it is not",
            table,
            default_width,
            conf_key,
        )
    return default_width
