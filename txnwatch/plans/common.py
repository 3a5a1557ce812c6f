"""Shared first steps of the jobs: read, decode, de-duplicate, load models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.operators.decode import inspect_messages, valid_transactions
from txnwatch.operators.dedup import first_delivery
from txnwatch.operators.scoring import FrozenModel, load_frozen_models, load_model
from txnwatch.settings import DEFAULTS, Settings
from txnwatch.sources import tables


def inspected_messages(spark: SparkSession, folder: str, with_key: bool = True, with_topic: bool = True) -> DataFrame:
    """Every topic message decoded and labelled (see ``inspect_messages``)."""
    return inspect_messages(tables.messages(spark, folder), with_key=with_key, with_topic=with_topic)


def valid_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid topic messages with their broker time, repeats kept (message key and topic not read)."""
    inspected = inspect_messages(tables.messages(spark, folder), with_key=False, with_topic=False)
    return valid_transactions(inspected, keep_broker_time=True)


def deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """One decoded row per transaction id, from its first delivery."""
    return first_delivery(valid_messages(spark, folder))


def frozen_model(spark: SparkSession, folder: str, settings: Settings = DEFAULTS, name: str | None = None) -> FrozenModel:
    return load_model(tables.centres(spark, folder), name or settings.model_name, settings)


def frozen_models(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> list[FrozenModel]:
    models = load_frozen_models(tables.centres(spark, folder), settings)
    return [models[name] for name in sorted(models)]
