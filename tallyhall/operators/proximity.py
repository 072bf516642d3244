"""Matching two sets of events that lie close in time, without pairing them.

The usual join on a time tolerance makes every pair of nearby events, which grows with the square of
a busy minute. To know which events have exactly one partner it is enough to count partners, and the
partner's number is then the sum of the numbers counted. Both are differences of running totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.columns import ntz_micros


def only_neighbours(
    left: DataFrame, right: DataFrame, on: Sequence[str], at: str, number: str, seconds: int
) -> DataFrame:
    """(``left`` columns, ``number``) for rows of ``left`` that have exactly one partner in ``right``
    and are that partner's only one.

    Partners have equal, non-null ``on`` columns and times ``at`` no more than ``seconds`` apart.
    ``number`` is a whole-number key of ``right``. Events are dealt out by ``on`` and by slots of
    time, each slot with the events just beyond its borders, so a very common value of ``on`` is
    spread over as many tasks as it has slots.
    """
    reach = seconds * 1_000_000
    slot = 12 * reach

    def events(df: DataFrame, is_left: bool) -> DataFrame:
        micros = ntz_micros(at)
        home = F.floor(micros / slot).cast("long")
        # A slot also sees what lies within reach of it.
        slots = F.sequence(F.floor((micros - reach) / slot).cast("long"), F.floor((micros + reach) / slot).cast("long"))
        row = F.struct(*df.columns) if is_left else F.lit(None).cast(left.select(F.struct(*left.columns)).schema[0].dataType)
        present = df
        for column in on:
            present = present.where(F.col(column).isNotNull())
        return present.where(F.col(at).isNotNull()).select(
            *[F.col(c).alias(f"_on_{c}") for c in on], micros.alias("_at"), home.alias("_home"),
            F.explode(slots).alias("_slot"), F.lit(is_left).alias("_is_left"), row.alias("_row"),
            (F.lit(None) if is_left else F.col(number)).cast("decimal(38,0)").alias("_number"),
        )

    near = Window.partitionBy(*[f"_on_{c}" for c in on], "_slot").orderBy("_at")

    def within(total: Column) -> Column:
        upto = total.over(near.rangeBetween(Window.unboundedPreceding, reach))
        return upto - F.coalesce(total.over(near.rangeBetween(Window.unboundedPreceding, -reach - 1)), F.lit(0))

    counted = (
        events(left, True).unionByName(events(right, False))
        .withColumns({
            "_lefts": within(F.count_if("_is_left")),
            "_rights": within(F.count_if(~F.col("_is_left"))),
            "_partner": within(F.sum("_number")),
        })
        .where(F.col("_slot") == F.col("_home"))
    )
    lefts = counted.where(F.col("_is_left") & (F.col("_rights") == 1)).select(
        "_row.*", F.col("_partner").cast("long").alias(f"_{number}")
    )
    rights = counted.where(~F.col("_is_left") & (F.col("_lefts") == 1)).select(
        F.col("_number").cast("long").alias(f"_{number}")
    )
    return lefts.join(rights, f"_{number}", "left_semi").withColumnRenamed(f"_{number}", f"only_{number}")
