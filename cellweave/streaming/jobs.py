"""Streaming jobs whose results don't depend on arrival order, batching, duplicates or restarts.

Each `follow_*` function starts a stream and returns a handle for reading its current result.
Each `stream_*` query processes all available files and returns that result; when rerun with
the same `out_dir`, it processes only new files.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    floor,
    lit,
    posexplode,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cellweave.assay import TEST, TRAIN
from cellweave.bounds import broadcast_if_small, prefilter
from cellweave.functions.metrics import count_undefined
from cellweave.functions.vectors import is_stored_value, pearson
from cellweave.learning.scoring import predict_blend, prepare_scoring_inputs
from cellweave.operators.blending import blend_predictions
from cellweave.operators.evaluation import explode_vectors
from cellweave.operators.exact_sums import LIMBS, limbs_to_double, with_limbs
from cellweave.operators.history import FOLD_KEY, epoch_scores, fold_status
from cellweave.operators.pruning import is_kept
from cellweave.plans.inputs import ALPHA, PREDICTION_KEY, Inputs, in_run, is_usable
from cellweave.sources.tables import read_table, stream_input
from cellweave.streaming.repeats import deduplicate_stream
from cellweave.streaming.sinks import KeyedTable, StreamTrigger, start
from cellweave.workspace import join_path, make_unique_path

SCORED_CELLS = "scored_cells"


@dataclass(frozen=True)
class StreamHandle:
    """A running streaming query, a reader for its current output, and its cached lookup table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    lookup: DataFrame | None = None

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, unpersist the lookup table and return the result."""
        self.query.awaitTermination()
        if self.lookup is not None:
            self.lookup.unpersist()
        return self.read()


def _read_stream(inputs: Inputs, name: str, pace: StreamTrigger) -> DataFrame:
    return stream_input(inputs.spark, inputs.folder, name, pace.max_files_per_batch)


def _cache_static_table(df: DataFrame) -> DataFrame:
    """Partition by `cell_id` and cache, so micro-batches don't rescan, clean or reshuffle `df`."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(n_partitions, "cell_id")
        .sortWithinPartitions("cell_id")
        .persist()
    )


def _start_update_stream(
    updates: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    out_dir: str,
    pace: StreamTrigger,
) -> StreamingQuery:
    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch)
    return start(updates.sparkSession, writer, out_dir, pace)


def _create_keyed_table(
    df: DataFrame, out_dir: str, name: str, keys: Sequence[str]
) -> KeyedTable:
    return KeyedTable(join_path(out_dir, name), keys, df.schema)


def follow_cells(
    inputs: Inputs, out_dir: str, pace: StreamTrigger = StreamTrigger()
) -> StreamHandle:
    """Score incoming cells and append each to `scored_cells` once, partitioned by `status`.

    The status is 'scored' if the cell has a blended prediction, otherwise the reason it has none.
    """
    models = inputs.networks()
    cohort = _cache_static_table(inputs.coded_cohort())
    features = deduplicate_stream(
        _read_stream(inputs, "cell_features", pace), ["cell_id"]
    )
    cells = prepare_scoring_inputs(features, cohort, models)
    blend_status = when(col("blend").isNull(), "constant_outputs").otherwise("scored")
    status = coalesce("obstacle", blend_status).alias("status")
    scored = predict_blend(cells, models).select("cell_id", "blend", status)
    writer = scored.writeStream.format("parquet").option(
        "path", join_path(out_dir, SCORED_CELLS)
    )

    def read_result() -> DataFrame:
        stored = read_table(inputs.spark, out_dir, SCORED_CELLS, scored.schema)
        values = posexplode("blend").alias("target_pos", "blend")
        return stored.filter(col("status") == "scored").select("cell_id", values)

    return StreamHandle(
        start(inputs.spark, writer.partitionBy("status"), out_dir, pace),
        read_result,
        cohort,
    )


def follow_blends(
    inputs: Inputs,
    out_dir: str,
    pace: StreamTrigger = StreamTrigger(),
    run: str = ALPHA,
) -> StreamHandle:
    """Upsert a test cell's row in `blends` whenever a fold prediction from `run` arrives for it."""
    scores = inputs.model_scores().filter(in_run(run))
    predictions = _read_stream(inputs, "fold_predictions", pace)
    valid = predictions.filter(
        in_run(run) & is_usable("pred", inputs.n_targets, varying=True)
    )
    test_cells = inputs.cells(TEST).select("cell_id")
    updated_at = F.max("scored_at").alias("updated_at")
    updates = blend_predictions(
        prefilter(valid, test_cells), scores, updated_at, cells=test_cells
    )
    updates = updates.withColumn("complete", col("n_models") == scores.count())
    blends = _create_keyed_table(updates, out_dir, "blends", ["cell_id"])

    def read_result() -> DataFrame:
        exploded = explode_vectors(blends.read(inputs.spark), ["blend"])
        return exploded.select(
            "cell_id", "target_pos", "n_models", "complete", "updated_at", "blend"
        )

    return StreamHandle(
        _start_update_stream(updates, blends.upsert, out_dir, pace), read_result
    )


def follow_daily_scores(
    inputs: Inputs, out_dir: str, pace: StreamTrigger = StreamTrigger()
) -> StreamHandle:
    """Maintain each run's mean Pearson per UTC day in `daily_scores`, including late rows."""
    targets = _cache_static_table(inputs.targets())
    predictions = _read_stream(inputs, "fold_predictions", pace)
    predictions = predictions.filter(is_usable("pred", inputs.n_targets))
    utc_date = date_from_unix_date(
        floor(unix_seconds("scored_at") / 86_400).cast("int")
    )
    updates = (
        deduplicate_stream(predictions, PREDICTION_KEY)
        .join(targets, "cell_id")
        .select(
            "run_name",
            utc_date.alias("scored_on"),
            pearson("targets", "pred").alias("pearson"),
        )
        .groupBy("run_name", "scored_on")
        .agg(
            count("*").alias("n_pairs"),
            count_undefined("pearson").alias("n_undefined"),
            avg("pearson").alias("mean_pearson"),
        )
    )
    daily_scores = _create_keyed_table(
        updates, out_dir, "daily_scores", ["run_name", "scored_on"]
    )
    query = _start_update_stream(updates, daily_scores.upsert, out_dir, pace)
    return StreamHandle(query, lambda: daily_scores.read(inputs.spark), targets)


def follow_gene_totals(
    inputs: Inputs, out_dir: str, pace: StreamTrigger = StreamTrigger()
) -> StreamHandle:
    """Maintain per-gene training sums in `gene_totals`; they determine which genes are retained.

    The state store holds only the distinct entry keys, regardless of duplicate deliveries.
    Sums are stored as exact `LIMBS`, so they do not depend on arrival order.
    """
    genes = inputs.table("genes").select("gene_id")
    entries = _read_stream(inputs, "matrix_entries", pace).filter(
        is_stored_value("reading")
    )
    matched = entries.join(broadcast_if_small(genes), "gene_id", "left_semi")
    train_cells = _cache_static_table(inputs.cells(TRAIN).select("cell_id"))
    train_entries = matched.join(
        broadcast_if_small(train_cells), "cell_id", "left_semi"
    ).drop("donor")
    deduplicated = with_limbs(
        deduplicate_stream(train_entries, ["cell_id", "gene_id"]), col("reading")
    )
    increments = deduplicated.select(
        "gene_id", lit(1).cast("long").alias("n_cells"), *LIMBS
    )
    totals = _create_keyed_table(increments, out_dir, "gene_totals", ["gene_id"])

    def read_result() -> DataFrame:
        all_genes = genes.join(totals.read(inputs.spark), "gene_id", "left").fillna(0)
        train_sum = limbs_to_double([col(name) for name in LIMBS]).alias("train_sum")
        return all_genes.select("gene_id", "n_cells", train_sum).withColumn(
            "kept", is_kept()
        )

    return StreamHandle(
        _start_update_stream(increments, totals.add, out_dir, pace),
        read_result,
        train_cells,
    )


def follow_training_logs(
    inputs: Inputs, out_dir: str, pace: StreamTrigger = StreamTrigger()
) -> StreamHandle:
    """Maintain each epoch's latest score in `epoch_scores` and each fold's status in `fold_status`.

    Logging an epoch again can lower the best score, so the status of each affected fold is
    recomputed from all its epochs.
    """
    updates = epoch_scores(_read_stream(inputs, "training_log", pace))
    epochs = _create_keyed_table(updates, out_dir, "epoch_scores", [*FOLD_KEY, "epoch"])
    folds = _create_keyed_table(fold_status(updates), out_dir, "fold_status", FOLD_KEY)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = epochs.upsert(batch, batch_id)
        affected_epochs = epochs.read(batch.sparkSession).join(
            changed, list(FOLD_KEY), "left_semi"
        )
        folds.upsert(fold_status(affected_epochs), batch_id)

    return StreamHandle(
        _start_update_stream(updates, write_batch, out_dir, pace),
        lambda: folds.read(inputs.spark),
    )


def _run_to_completion(
    start_job: Callable[..., StreamHandle],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
) -> DataFrame:
    return start_job(
        Inputs(spark, data_dir), out_dir or make_unique_path(spark, "stream")
    ).finish()


def stream_score_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score incoming cells with the saved fold networks and return their blended predictions."""
    return _run_to_completion(follow_cells, spark, data_dir, out_dir)


def stream_blend_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally blend each test cell's fold predictions, handling late and duplicate rows."""
    return _run_to_completion(follow_blends, spark, data_dir, out_dir)


def stream_daily_pearson(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the mean Pearson correlation of incoming held-out predictions by run and day."""
    return _run_to_completion(follow_daily_scores, spark, data_dir, out_dir)


def stream_gene_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each gene's training sum and `kept` flag as matrix entries arrive."""
    return _run_to_completion(follow_gene_totals, spark, data_dir, out_dir)


def stream_best_epoch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each fold's best epoch and early stopping status from live training logs."""
    return _run_to_completion(follow_training_logs, spark, data_dir, out_dir)
