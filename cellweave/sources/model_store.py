"""Model store: one row per tensor, with the model's score and config, partitioned by run and fold.

A large tensor may be flattened and chunked into several rows, ordered by `piece`. Small models are
collected to the driver. For large ones, only the layout is collected and tasks read the weights.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, from_json, inline, lit
from pyspark.sql.types import StructType

from cellweave.bounds import (
    to_arrow_table,
    collect_small,
    fetch_parameters,
    lend,
    create_local_df,
)
from cellweave.sources.folders import exists, task_file_system
from cellweave.sources.tables import overwrite_partitions
from cellweave.workspace import join_path

MODELS_TABLE = "models"
MAX_FETCHED_BYTES = 32 << 20
_METADATA_COLUMNS = ("run_name", "fold", "score", "config")
_SCHEMA = (
    "run_name string, fold int, score double, config string, "
    "tensor_name string, shape array<int>, weights array<float>, piece long"
)


@dataclass(frozen=True)
class StoredTensors:
    """A lazy reference to weights in `files`. `starts` holds each chunk's offset in its tensor."""

    shapes: dict[str, tuple[int, ...]]
    starts: dict[tuple[str, int], int]
    files: tuple[str, ...]

    @classmethod
    def listed(cls, chunks: Sequence[dict]) -> "StoredTensors":
        """Build from a model's rows, sorted by `piece`, with each chunk's `size` and `file`."""
        shapes = {}
        starts = {}
        tensor_sizes = defaultdict(int)
        for chunk in chunks:
            name = chunk["tensor_name"]
            shapes[name], starts[name, chunk["piece"]] = (
                tuple(chunk["shape"]),
                tensor_sizes[name],
            )
            tensor_sizes[name] += chunk["size"]
        if mismatched := [
            name
            for name, shape in shapes.items()
            if math.prod(shape) != tensor_sizes[name]
        ]:
            raise ValueError(
                f"the stored pieces do not make up the tensors {mismatched}"
            )
        return cls(
            shapes, starts, tuple(sorted({unquote(chunk["file"]) for chunk in chunks}))
        )

    def read(self, dtype: type) -> dict[str, np.ndarray]:
        """Read the tensors a few chunks at a time to avoid holding two copies in memory."""
        tensors = {name: np.empty(shape, dtype) for name, shape in self.shapes.items()}
        for file_system, path in map(task_file_system, self.files):
            with pq.ParquetFile(
                path, filesystem=file_system, buffer_size=1 << 20
            ) as file:
                for batch in file.iter_batches(
                    8, columns=["tensor_name", "piece", "weights"]
                ):
                    names, chunk_ids = (
                        batch["tensor_name"].to_pylist(),
                        batch["piece"].to_pylist(),
                    )
                    for name, chunk_id, weights in zip(
                        names, chunk_ids, batch["weights"], strict=True
                    ):
                        destination = tensors[name].reshape(-1)[
                            self.starts[name, chunk_id] :
                        ]
                        destination[: len(weights)] = weights.values.to_numpy()
        return tensors


@dataclass(frozen=True)
class SavedModel:
    """One fold's weights, with its validation score and JSON config."""

    run_name: str
    fold: int
    score: float
    config: str
    tensors: dict[str, np.ndarray] | StoredTensors

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The shape of every tensor."""
        if isinstance(self.tensors, StoredTensors):
            return self.tensors.shapes
        return {name: tensor.shape for name, tensor in self.tensors.items()}

    @property
    def held_bytes(self) -> int:
        """The size in bytes of the in-memory weights serialized with this object."""
        if isinstance(self.tensors, StoredTensors):
            return 0
        return sum(tensor.nbytes for tensor in self.tensors.values())

    def arrays(self, dtype: type) -> dict[str, np.ndarray]:
        """Return the tensors as `dtype` arrays. `StoredTensors` are read by the calling process."""
        if isinstance(self.tensors, StoredTensors):
            return self.tensors.read(dtype)
        return {
            name: tensor.astype(dtype, copy=False)
            for name, tensor in self.tensors.items()
        }

    def rows(self) -> list[tuple]:
        """Convert the model to model store rows, one per tensor."""
        metadata = (self.run_name, self.fold, self.score, self.config)
        return [
            (*metadata, k, v.shape, v.ravel(), 0)
            for k, v in self.arrays(np.float32).items()
        ]

    def label(self, tensors: DataFrame) -> DataFrame:
        """Add this model's metadata columns to tensor or chunk rows to match the store schema."""
        metadata_columns = [
            lit(getattr(self, name)).alias(name) for name in _METADATA_COLUMNS
        ]
        return tensors.select(
            *metadata_columns, "tensor_name", "shape", "weights", "piece"
        )


def explode_tensors(fold_models: DataFrame) -> DataFrame:
    """Explode one row per model into one row per tensor. Models without tensors are dropped."""
    tensors_df = fold_models.select(
        "run_name", "fold", "score", "config", inline("tensors")
    )
    return tensors_df.withColumn("piece", lit(0).cast("long"))


def get_int_setting(name: str) -> Column:
    """Extract a top-level integer from the JSON config, or null if it is missing or malformed."""
    return from_json("config", f"{name} int", {"allowSingleQuotes": "false"})[name]


def write_models(
    tensors_df: DataFrame, folder: str, own: set[str] | None = None
) -> None:
    """Write tensor rows, overwriting only the run and fold partitions they belong to."""
    overwrite_partitions(tensors_df, folder, MODELS_TABLE, ["run_name", "fold"], own)


def read_models(
    spark: SparkSession,
    folder: str,
    run_name: str | None = None,
    fold: int | None = None,
) -> DataFrame:
    """Read the tensor rows of all saved folds, optionally filtered to one run.

    If `fold` is set, only that partition is read, so others can be overwritten concurrently. This
    requires a `run_name` that needs no path escaping.
    """
    base_path = join_path(folder, MODELS_TABLE)
    if not exists(spark, base_path):
        return create_local_df(spark, [], _SCHEMA)
    path = (
        base_path
        if fold is None
        else join_path(base_path, f"run_name={run_name}", f"fold={fold}")
    )
    tensors_df = spark.read.schema(_SCHEMA).option("basePath", base_path).parquet(path)
    return (
        tensors_df
        if run_name is None
        else tensors_df.filter(col("run_name") == run_name)
    )


def save_models(
    spark: SparkSession,
    models: Sequence[SavedModel],
    folder: str,
    own: set[str] | None = None,
) -> None:
    """Save fitted models as float32. They are broadcast, as they may exceed the task size limit."""
    schema = StructType.fromDDL(_SCHEMA)
    tables = [to_arrow_table(model.rows(), schema) for model in models]
    with lend(
        spark, tables, sum(table.nbytes for table in tables), "model weights"
    ) as broadcast:

        def emit_model_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for model_index in batch["id"].to_pylist():
                    yield from broadcast.value[model_index].to_batches()

        model_indices = spark.range(len(models), numPartitions=max(len(models), 1))
        write_models(model_indices.mapInArrow(emit_model_batches, schema), folder, own)


def load_models(tensors_df: DataFrame) -> list[SavedModel]:
    """Collect tensor rows into models, ordered by run and fold, after checking their total size."""
    return _collect_models(
        tensors_df, tensors_df.agg(F.sum(array_size("weights"))).first()[0] or 0
    )


def open_models(
    spark: SparkSession, folder: str, run_name: str | None = None
) -> list[SavedModel]:
    """Return the saved models, ready for scoring and ordered by run and fold.

    If their weights total more than `MAX_FETCHED_BYTES`, they are loaded lazily from the store.
    Scoring with a lazily loaded model fails once its fold's partition has been overwritten.
    """
    if not exists(spark, join_path(folder, MODELS_TABLE)):
        return []
    tensors_df = read_models(spark, folder, run_name)
    layout = (
        "tensor_name",
        "shape",
        "piece",
        "size(weights) size",
        "_metadata.file_path file",
    )
    chunks = collect_small(
        tensors_df.selectExpr(*_METADATA_COLUMNS, *layout), "pieces of tensors"
    )
    if 4 * (n_weights := sum(chunk["size"] for chunk in chunks)) <= MAX_FETCHED_BYTES:
        return _collect_models(tensors_df, n_weights)
    chunks.sort(
        key=lambda chunk: (chunk["run_name"], chunk["fold"], chunk["piece"] or 0)
    )
    by_model = groupby(chunks, itemgetter(*_METADATA_COLUMNS))
    return [
        SavedModel(*metadata, StoredTensors.listed(list(group)))
        for metadata, group in by_model
    ]


def _collect_models(tensors_df: DataFrame, n_weights: int) -> list[SavedModel]:
    table = fetch_parameters(tensors_df, 4 * n_weights, "model weights")
    metadata = table.drop_columns("weights").to_pylist()
    models = {}
    chunks_by_tensor = defaultdict(dict)
    for row, weights in zip(metadata, table["weights"], strict=True):
        key = (row["run_name"], row["fold"])
        models.setdefault(key, SavedModel(*key, row["score"], row["config"], {}))
        chunks_by_tensor[key, row["tensor_name"], *row["shape"]][
            row["piece"]
        ] = weights.values.to_numpy()
    for (key, name, *shape), chunks in chunks_by_tensor.items():
        models[key].tensors[name] = np.hstack(
            [chunks[i] for i in sorted(chunks)]
        ).reshape(shape)
    return [models[key] for key in sorted(models)]
