"""Per-batch metrics rows and the dashboard summary built from them.

A metrics row holds seven additive counters, so the all-time summary is a plain
sum over stored rows and any split of a batch into parts adds up to the same
row.  Counters are 64-bit and amounts exact decimals; nothing is limited to
32 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.eventtime import clock_literal, epoch_seconds
from txnwatch.functions.money import CENTS, to_cents, truncate_units
from txnwatch.sources.tables import METRIC_COUNTERS

TOTAL, FRAUD, DETECTION, NORMAL_AMOUNT, FRAUD_AMOUNT, NORMAL_FAILED, FRAUD_FAILED = METRIC_COUNTERS


def _zero_sum(expr: Column, kind: str = "long") -> Column:
    return F.coalesce(F.sum(expr), F.lit(0)).cast(kind)


def weighted_rows(verdicts: DataFrame) -> DataFrame:
    """Per-transaction verdict rows in the weighted shape the metrics read.

    The metrics accept rows standing for ``_n`` transactions that share one
    verdict: ``_n``, ``_secs`` (sum of event epoch seconds), ``_cents`` (exact
    sum of amounts rounded to cents), ``_f`` (failed rows) and
    ``windows_flagged``.  Scored buckets already have this shape; single
    transactions get weight 1 here.
    """
    return verdicts.select(
        F.lit(1).cast("long").alias("_n"),
        epoch_seconds(F.col("transaction_timestamp")).alias("_secs"),
        to_cents(F.col("transaction_amount")).alias("_cents"),
        (F.col("is_failed_transaction") == 1).cast("long").alias("_f"),
        F.col("windows_flagged"),
    )


def transaction_grain_metrics(weighted: DataFrame, clock_micros: int) -> DataFrame:
    """One metrics row counting each transaction once with its any-window verdict.

    ``weighted`` has the columns of ``weighted_rows``.  Latency is the clock's
    whole epoch second minus the event's, summed over fraud transactions.
    """
    clock = clock_literal(clock_micros)
    clock_s = F.lit(clock_micros // 1_000_000).cast("long")
    fraud = F.col("windows_flagged") > 0
    n = F.col("_n")
    return weighted.agg(
        _zero_sum(n).alias(TOTAL),
        _zero_sum(F.when(fraud, n)).alias(FRAUD),
        _zero_sum(F.when(fraud, n * clock_s - F.col("_secs"))).alias(DETECTION),
        _zero_sum(F.when(~fraud, F.col("_cents")), CENTS).alias(NORMAL_AMOUNT),
        _zero_sum(F.when(fraud, F.col("_cents")), CENTS).alias(FRAUD_AMOUNT),
        _zero_sum(F.when(~fraud, F.col("_f"))).alias(NORMAL_FAILED),
        _zero_sum(F.when(fraud, F.col("_f"))).alias(FRAUD_FAILED),
    ).withColumn("updated_at", clock)


def window_grain_metrics(weighted: DataFrame, windows_per_row: int, clock_micros: int) -> DataFrame:
    """One metrics row counting each transaction once per window it lies in.

    A transaction in k windows, ``windows_flagged`` of them fraud, adds
    ``windows_flagged`` fraud rows and ``k - windows_flagged`` normal rows, so
    no per-window rows are materialised.  Class amount totals are truncated
    toward zero to whole units after exact summing.
    """
    k = F.lit(windows_per_row).cast("long")
    clock = clock_literal(clock_micros)
    clock_s = F.lit(clock_micros // 1_000_000).cast("long")
    wf = F.col("windows_flagged").cast("long")
    nf = k - wf
    n = F.col("_n")
    return weighted.agg(
        _zero_sum(n * k).alias(TOTAL),
        _zero_sum(wf * n).alias(FRAUD),
        _zero_sum(wf * (n * clock_s - F.col("_secs"))).alias(DETECTION),
        truncate_units(_zero_sum(nf * F.col("_cents"), CENTS)).alias(NORMAL_AMOUNT),
        truncate_units(_zero_sum(wf * F.col("_cents"), CENTS)).alias(FRAUD_AMOUNT),
        _zero_sum(nf * F.col("_f")).alias(NORMAL_FAILED),
        _zero_sum(wf * F.col("_f")).alias(FRAUD_FAILED),
    ).withColumn("updated_at", clock)


def _counter_sums() -> list[Column]:
    return [_zero_sum(F.col(c).cast("long")).alias(c) for c in METRIC_COUNTERS]


def metrics_totals(metrics: DataFrame) -> DataFrame:
    """All-time sums of the stored counters (nulls ignored) and the latest update."""
    return metrics.agg(*_counter_sums(), F.max("updated_at").alias("updated_at"))


def _ratio(num: Column, den: Column, scale: float | None = None) -> Column:
    quotient = num.cast("double") / den.cast("double")
    if scale is not None:
        quotient = quotient * F.lit(scale)
    return F.when(den > 0, quotient).otherwise(F.lit(0.0))


def kpis(totals: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Dashboard ratios from summed counters; 0.0 wherever a denominator is not positive."""
    t, f, d = F.col(TOTAL), F.col(FRAUD), F.col(DETECTION)
    n = t - f
    cols = [F.col(k) for k in (keys or [])]
    cols += [
        t.alias(TOTAL),
        f.alias(FRAUD),
        _ratio(f, t, 100.0).alias("fraud_transactions_pct"),
        _ratio(d, f).alias("avg_detection_time"),
        _ratio(F.col(NORMAL_AMOUNT), n).alias("avg_normal_amount"),
        _ratio(F.col(FRAUD_AMOUNT), f).alias("avg_fraud_amount"),
        _ratio(F.col(NORMAL_FAILED), n, 100.0).alias("normal_failed_pct"),
        _ratio(F.col(FRAUD_FAILED), f, 100.0).alias("fraud_failed_pct"),
        F.col("updated_at"),
    ]
    return totals.select(*cols)


def dashboard_summary(metrics: DataFrame) -> DataFrame:
    """The dashboard's one-row summary of every stored metrics row."""
    return kpis(metrics_totals(metrics))


def summary_json(summary: DataFrame) -> DataFrame:
    """The summary row as one JSON document (the shape a dashboard fetches)."""
    return summary.select(F.to_json(F.struct(*[F.col(c) for c in summary.columns])).alias("summary"))


def summary_by_day(metrics: DataFrame) -> DataFrame:
    """Dashboard KPIs per UTC day of ``updated_at``."""
    daily = metrics.groupBy(F.to_date("updated_at").alias("metric_day")).agg(
        *_counter_sums(), F.max("updated_at").alias("updated_at")
    )
    return kpis(daily, ["metric_day"])


def metrics_table_checks(metrics: DataFrame) -> DataFrame:
    """Rows breaking the counters' rules, and rows repeating the previous batch.

    The previous row is found per UTC day with ``lag``; the first row of a day
    takes the last row of the closest earlier day from a per-day summary, so
    no step orders the whole table in one task.
    """
    counters = [F.col(c) for c in METRIC_COUNTERS]
    packed = F.struct(*counters)
    day = F.to_date("updated_at")
    rows = metrics.withColumn("_day", day).withColumn("_packed", packed)
    in_day = Window.partitionBy("_day").orderBy("updated_at")
    rows = rows.withColumn("_prev", F.lag("_packed").over(in_day))
    day_last = rows.groupBy("_day").agg(F.max_by("_packed", "updated_at").alias("_last"))
    day_last = day_last.withColumn("_prev_day_last", F.lag("_last").over(Window.orderBy("_day")))
    rows = rows.join(day_last.select("_day", "_prev_day_last"), "_day", "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))

    t, f = F.col(TOTAL), F.col(FRAUD)
    all_known = reduce_and([c.isNotNull() for c in counters])
    checks = {
        "null_counter": reduce_or([c.isNull() for c in counters]),
        "negative_counter": reduce_or([F.coalesce(c < 0, F.lit(False)) for c in counters]),
        "fraud_exceeds_total": F.coalesce(f > t, F.lit(False)),
        "failed_exceeds_class": F.coalesce(F.col(NORMAL_FAILED) > t - f, F.lit(False))
        | F.coalesce(F.col(FRAUD_FAILED) > f, F.lit(False)),
        "repeat_of_previous": all_known
        & prev.isNotNull()
        & reduce_and([F.coalesce(F.col(c) == prev.getField(c), F.lit(False)) for c in METRIC_COUNTERS]),
    }
    issues = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    return rows.select("updated_at", F.explode(F.array_compact(issues)).alias("issue"))


def reduce_and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def reduce_or(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
