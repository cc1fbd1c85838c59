"""Select the cohort from the cell metadata and encode it as model covariates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, concat, when

from cellweave.assay import COHORT_TECHNOLOGY, GENDER_ZERO_DONORS
from cellweave.bounds import (
    MAX_LOOKUP_BYTES,
    MAX_LOOKUP_ROWS,
    collect_if_small,
    create_local_df,
)
from cellweave.operators.ordering import rank_rows


def select_cohort(
    metadata: DataFrame, technology: str = COHORT_TECHNOLOGY
) -> DataFrame:
    """Return one `(cell_id, donor, cell_type)` row per cell measured with `technology`."""
    cohort = metadata.filter(col("technology") == technology)
    return cohort.select("cell_id", "donor", "cell_type").distinct()


def build_label_codes(
    df: DataFrame, label_col: str, code_col: str, max_lookup: int = MAX_LOOKUP_ROWS
) -> DataFrame:
    """Label-encode the distinct non-null strings in `label_col` from 0 in code-point order.

    Up to `max_lookup` labels are encoded on the driver as a broadcast lookup table. Label sets
    that exceed the row or byte limit are ranked on the cluster.
    """
    labels = df.select(label_col).dropna().distinct()
    collected = collect_if_small(labels, max_lookup)
    if collected is None or collected.nbytes > MAX_LOOKUP_BYTES:
        return rank_rows(labels, [label_col], code_col).withColumn(
            code_col, col(code_col).cast("int")
        )
    label_codes = [
        (label, code)
        for code, label in enumerate(sorted(collected[label_col].to_pylist()))
    ]
    return broadcast(
        create_local_df(
            df.sparkSession, label_codes, f"{label_col} string, {code_col} int"
        )
    )


def flag_not_in(col_name: str, zero_values: Sequence) -> Column:
    """Return 0 where the column is in `zero_values` and 1 otherwise, including for nulls."""
    return when(col(col_name).isin(*zero_values), 0).otherwise(1)


def encode_cohort(cohort: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Add `type_code` from the `type_codes` lookup table, and the donor's `gender` flag."""
    gender = flag_not_in("donor", GENDER_ZERO_DONORS).alias("gender")
    return cohort.join(type_codes, "cell_type", "left").select(
        *cohort.columns, "type_code", gender
    )


def with_metadata(
    cells: DataFrame, metadata: DataFrame, technology: str = COHORT_TECHNOLOGY
) -> DataFrame:
    """Add each cell's `donor` and `cell_type`, and a `status` that explains any missing values."""
    in_cohort = col("technology").eqNullSafe(technology)
    status = (
        when(~in_cohort, "other_technology")
        .when(col("donor").isNull() | col("cell_type").isNull(), "incomplete")
        .otherwise("ok")
    )
    cell_metadata = metadata.select(
        "cell_id",
        *[when(in_cohort, col(name)).alias(name) for name in ("donor", "cell_type")],
        status.alias("status"),
    )
    return cells.join(cell_metadata.distinct(), "cell_id", "left").fillna(
        {"status": "absent"}
    )


def append_covariates(vector_col: str, covariates: Sequence[str]) -> Column:
    """Append the values of the numeric `covariates` columns to a vector."""
    return concat(vector_col, array(*[col(name).cast("float") for name in covariates]))
