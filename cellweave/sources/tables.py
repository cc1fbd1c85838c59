"""Read and write the Parquet input tables and named Parquet tables in an output folder."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from cellweave.sources.folders import (
    exists,
    find,
    prepare_output_path,
    move,
    delete_owned_folder,
    replacing,
    staging_folder,
)
from cellweave.workspace import join_path

INPUT_SCHEMAS = {
    "genes": "gene_id long, col_pos int, gene_name string",
    "matrix_rows": "cell_id string, split string, line_no long",
    "matrix_entries": "cell_id string, gene_id long, reading float, donor long",
    "cell_metadata": "cell_id string, donor long, cell_type string, technology string",
    "cell_targets": "cell_id string, targets array<float>",
    "cell_features": "cell_id string, features array<float>",
    "fold_predictions": (
        "cell_id string, run_name string, fold int, pred array<float>, scored_at timestamp"
    ),
    "fold_models": (
        "run_name string, fold int, score double, config string, "
        "tensors array<struct<tensor_name string, shape array<int>, weights array<float>>>"
    ),
    "target_basis": "component long, loading array<float>",
    "training_log": (
        "run_id long, fold int, epoch int, tag string, step long, metric_value float, "
        "logged_at timestamp"
    ),
    "result_template": "row_id long, target double",
    "row_picks": "list_id long, pick_no long, cell_id string",
    "raw_records": "file_id long, file_kind string, record_no long, record string",
}


def read_input(
    spark: SparkSession, folder: str, name: str, *optional_fields: str
) -> DataFrame:
    """Read the file or folder `<folder>/<name>.parquet` with its declared schema.

    `optional_fields` are DDL definitions of extra columns, which are null if the table lacks them.
    """
    schema = ", ".join([INPUT_SCHEMAS[name], *optional_fields])
    return spark.read.schema(schema).parquet(join_path(folder, f"{name}.parquet"))


def write_input(
    df: DataFrame, folder: str, name: str, *extra_columns: str
) -> DataFrame:
    """Write the declared columns and `extra_columns` as input table `name`, and read it back.

    Column metadata goes in a table-level summary file, so files added later cannot shadow it.
    """
    schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    metadata = {field.name: df.schema[field.name].metadata for field in schema}
    columns = [
        df[f.name].cast(f.dataType).alias(f.name, metadata=metadata[f.name])
        for f in schema
    ]
    options = (
        {"parquet.summary.metadata.level": "COMMON_ONLY"}
        if any(metadata.values())
        else {}
    )
    return write_table(
        df.select(*columns, *extra_columns), folder, f"{name}.parquet", options=options
    )


def input_version(spark: SparkSession, folder: str, *names: str) -> int:
    """Hash the file paths, sizes and modification times of the given input tables."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([join_path(folder, f"{name}.parquet") for name in names])
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]


def stream_input(
    spark: SparkSession, folder: str, name: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # Use a glob path so that the streaming source accepts a single file as well as a folder.
    return reader.parquet(join_path(folder, f"{{{name}.parquet}}"))


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table that was written to `folder`."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(join_path(folder, name))


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write `df` as table `name` in `folder`, replacing any existing table, and read it back."""
    with replacing(df.sparkSession, folder, name) as path:
        df.write.options(**options or {}).partitionBy(*partition_by).parquet(path)
    return read_table(df.sparkSession, folder, name, df.schema).select(*df.columns)


def overwrite_partitions(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str],
    owned_paths: set[str] | None = None,
) -> None:
    """Overwrite only the table partitions that `df` has rows for.

    An existing partition stays in place until its replacement is fully written. A job that writes
    repeatedly should reuse one `owned_paths` set, which tracks the partitions it has written so
    they are overwritten without a backup.
    """
    spark = df.sparkSession
    owned_paths = set() if owned_paths is None else owned_paths
    with staging_folder(spark, folder) as staging:
        df.write.partitionBy(*partition_by).parquet(staging)
        for partition in find(
            spark, staging, join_path(*[f"{key}=*" for key in partition_by])
        ):
            if (path := join_path(folder, name, partition)) in owned_paths:
                delete_owned_folder(spark, path)
            move(
                spark,
                join_path(staging, partition),
                prepare_output_path(spark, folder, join_path(name, partition)),
            )
            owned_paths.add(path)


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table has a `_SUCCESS` marker from a completed write."""
    return exists(spark, join_path(folder, name, "_SUCCESS"))
