"""Exact, order-independent summation of single-precision values (Kulisch, 2013).

Every finite float is an integer multiple of 2^-149. That integer is stored in 24-bit limbs, and
each value spans at most two. Limbs are added as plain long sums, which Spark combines map-side and
which can accumulate 2^39 values without overflow. Carries are propagated once, in the final total.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, lit, shiftleft, shiftright, struct

LIMBS = tuple(f"limb{i}" for i in range(12))

_LIMB_BITS = 24
_LIMB_SCALES = [2.0 ** (_LIMB_BITS * i - 149) for i in range(len(LIMBS) - 1)]


def with_limbs(df: DataFrame, value: Column) -> DataFrame:
    """Add the `LIMBS` columns for a finite float. All limbs are 0 for a null."""
    # A float below 2^47 times a limb's scale, but above the previous limb's upper bound, is an
    # integer multiple of that scale.
    upper_bounds = [scale * 2 ** (2 * _LIMB_BITS - 1) for scale in _LIMB_SCALES]
    lowest_limb_cases = " ".join(
        f"WHEN abs(_value) < {bound}D THEN {i}" for i, bound in enumerate(upper_bounds)
    )
    inverse_scales = ", ".join(f"{1 / scale}D" for scale in _LIMB_SCALES)
    low = f"_units & {(1 << _LIMB_BITS) - 1}"
    high = f"shiftright(_units, {_LIMB_BITS})"
    limb_exprs = [
        f"if(_lowest = {i}, {low}, if(_lowest = {i - 1}, {high}, 0L)) AS {name}"
        for i, name in enumerate(LIMBS)
    ]
    return (
        df.withColumn("_value", value.cast("double"))
        .selectExpr("*", f"CASE {lowest_limb_cases} END AS _lowest")
        .selectExpr("*", f"bigint(_value * array({inverse_scales})[_lowest]) AS _units")
        .selectExpr("*", *limb_exprs)
        .drop("_value", "_lowest", "_units")
    )


def limbs_to_double(limbs: list[Column]) -> Column:
    """Convert summed `limbs` to a double, which is 0 only if the exact sum is 0.

    Each limb is reduced to a signed digit between -2^23 and 2^23 plus a carry, which avoids
    cancellation between digits.
    """

    def make_state(carry: Column, total: Column, scale: Column) -> Column:
        return struct(carry.alias("carry"), total.alias("total"), scale.alias("unit"))

    def add_limb(acc: Column, limb: Column) -> Column:
        limb_with_carry = acc["carry"] + limb
        scale = acc["unit"]
        carry = shiftright(limb_with_carry + (1 << _LIMB_BITS - 1), _LIMB_BITS)
        digit = limb_with_carry - shiftleft(carry, _LIMB_BITS)
        return make_state(
            carry, acc["total"] + digit * scale, scale * (1 << _LIMB_BITS)
        )

    initial_state = make_state(lit(0).cast("long"), lit(0.0), lit(_LIMB_SCALES[0]))
    return aggregate(
        array(*limbs),
        initial_state,
        add_limb,
        lambda acc: acc["total"] + acc["carry"] * acc["unit"],
    )


def exact_sum() -> Column:
    """Return an aggregate expression that sums the values encoded by `with_limbs`."""
    return limbs_to_double([F.sum(name) for name in LIMBS])
