"""Joins along time: totals of a key's recent past, and the next later event.

Both cut time into one-minute slots.  A busy account's rows so lie in as many tasks as it has busy minutes, and only one
summary row for each slot is ever ordered over the whole time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 60
_SLOT = SLOT_SECONDS * 1_000_000


def _slot(micros: Column) -> Column:
    """Start of the slot, in epoch microseconds."""
    return micros - F.pmod(micros, F.lit(_SLOT))


def _per_slot(rows: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return rows.groupBy(*keys, "_slot").agg(*[F.sum(m).alias(m) for m in measures])


def totals_before(events: DataFrame, probes: DataFrame, keys: list[str], probe_id: str, seconds: int, measures: dict[str, Column]) -> DataFrame:
    """For each probe, sums over the events of the same keys in the ``seconds`` before its time.

    Both inputs need the ``keys`` and ``ts`` (epoch microseconds).  An event exactly ``seconds`` earlier counts, one at the
    probe's own time doesn't.  ``measures`` are exact numbers of each event (whole or decimal).  Returns ``probe_id``
    and one column for each measure, 0 or null when no event counts.  Rows with a null key or time match nothing;
    such probes are not returned.

    The range is made of whole slots, read from totals for each key and slot, and of a part of the first and of the last
    slot, read from running sums within those slots.
    """
    if seconds % SLOT_SECONDS:
        raise ValueError(f"the range must be a multiple of {SLOT_SECONDS} seconds")
    micros, names = seconds * 1_000_000, list(measures)
    known = F.lit(True)
    for c in [*keys, "ts"]:
        known = known & F.col(c).isNotNull()
    events = events.where(known).select(*keys, "ts", _slot(F.col("ts")).alias("_slot"), *[x.alias(m) for m, x in measures.items()])
    probes = probes.where(known).select(*keys, "ts", _slot(F.col("ts")).alias("_slot"), F.col(probe_id).alias("_id"))

    whole = _per_slot(events, keys, names).unionByName(probes.select(*keys, "_slot").distinct(), allowMissingColumns=True)
    between = Window.partitionBy(*keys).orderBy("_slot").rangeBetween(_SLOT - micros, -1)
    whole = _per_slot(whole, keys, names).select(*keys, "_slot", *[F.sum(m).over(between).alias(m) for m in names])
    whole = probes.join(whole, [*keys, "_slot"]).select("_id", *names)

    first = probes.withColumns({"ts": F.col("ts") - micros, "_slot": F.col("_slot") - micros, "_first": F.lit(True)})
    marked = events.unionByName(first, allowMissingColumns=True).unionByName(probes.withColumn("_first", F.lit(False)), allowMissingColumns=True)
    slot = Window.partitionBy(*keys, "_slot")
    earlier = slot.orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)

    def part(m: str) -> Column:
        before = F.sum(m).over(earlier)
        return F.when(F.col("_first"), F.sum(m).over(slot) - F.coalesce(before, F.lit(0))).otherwise(before)

    parts = marked.select("_id", "_first", *[part(m).alias(m) for m in names]).where("_first is not null").drop("_first")
    return whole.unionByName(parts).groupBy("_id").agg(*[F.sum(m).alias(m) for m in names]).withColumnRenamed("_id", probe_id)


def next_time(rows: DataFrame, times: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``column``: the earliest of ``times`` at or after the row's ``ts``, null if there is none.

    Both inputs have ``ts`` (epoch microseconds); a null one finds nothing and is never found.
    """
    marked = rows.withColumn("_own", F.lit(True)).unionByName(times.where("ts is not null").select("ts", F.col("ts").alias("_time")), allowMissingColumns=True)
    marked = marked.withColumn("_slot", _slot(F.col("ts")))
    later = Window.partitionBy("_slot").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = marked.withColumn(column, F.when(F.col("ts").isNotNull(), F.min("_time").over(later))).where("_own")

    # One row for each slot: the first time in any later slot.
    slots = marked.where("_slot is not null").groupBy("_slot").agg(F.min("_time").alias("_after"))
    following = Window.orderBy(F.desc("_slot")).rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("_after", F.min("_after").over(following))
    found = within.join(slots, "_slot", "left").withColumn(column, F.coalesce(column, "_after"))
    return found.select(*rows.columns, column)


def previous_time(times: DataFrame, column: str) -> DataFrame:
    """``times`` with ``column``: the latest other ``ts`` before the row's own, null for the first."""
    marked = times.withColumn("_slot", _slot(F.col("ts")))
    earlier = Window.partitionBy("_slot").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    slots = marked.groupBy("_slot").agg(F.max("ts").alias("_before"))
    before = Window.orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("_before", F.max("_before").over(before))
    found = marked.withColumn(column, F.max("ts").over(earlier)).join(slots, "_slot", "left")
    return found.withColumn(column, F.coalesce(column, "_before")).select(*times.columns, column)
