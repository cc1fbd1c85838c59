"""Recover valid records from corrupt CSV files and quarantine the rest."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from cellweave.bounds import broadcast_if_small
from cellweave.sources.record_scan import scan_records
from cellweave.sources.records import first_field
from cellweave.sources.tables import write_table

logger = logging.getLogger(__name__)

RECORDS = "records"
RECORD_COUNTS = "record_counts"
SOUND, QUARANTINED = "sound", "quarantined"


def recover_records(
    spark: SparkSession, path: str, out_dir: str, crlf: bool = True
) -> DataFrame:
    """Recover valid records from the CSV files under `path` and quarantine the invalid ones.

    Writes and returns each data record with its file's `path`, `line_no`, `n_lines`, the raw
    `record` and a `status`: 'malformed', 'empty_key' if its first field is empty, or 'ok' with
    that field as `label`. The `records` table is partitioned by `outcome` ('sound' or
    'quarantined'). The `record_counts` table holds `n_kept` and `n_rejected` for each file.
    """
    scan = scan_records(spark, path, crlf)
    status = when(col("malformed"), "malformed").when(col("key") == "", "empty_key")
    is_valid = col("status") == "ok"
    classified_records = (
        scan.records.filter("line_no > 0")
        .join(broadcast_if_small(scan.files), "file_id")
        .withColumn("key", first_field(col("record")))
        .withColumn("status", status.otherwise("ok"))
        .select(
            *("path", "line_no", "n_lines", "status", "record"),
            when(is_valid, col("key")).alias("label"),
            when(is_valid, SOUND).otherwise(QUARANTINED).alias("outcome"),
        )
    )
    stored = write_table(classified_records, out_dir, RECORDS, ["outcome"])
    counts = stored.groupBy("path").agg(
        count_if(is_valid).alias("n_kept"), count_if(~is_valid).alias("n_rejected")
    )
    counts = scan.files.select("path").join(counts, "path", "left").fillna(0)
    totals = write_table(counts, out_dir, RECORD_COUNTS).groupBy().sum().first()
    logger.info("Kept %s records and quarantined %s", *totals)
    return stored
