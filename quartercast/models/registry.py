"""Registry for publishing and loading fitted models."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.sources.store import TableStore

log = logging.getLogger(__name__)


def publish_model(
    store: TableStore, name: str, model: PipelineModel, evaluation: DataFrame
) -> None:
    """Save a model, then write its one-row evaluation table to make it the current version."""
    model_uri = (store.folder / "_models" / f"{name}-{uuid.uuid4().hex}").uri
    model.save(model_uri)
    record = evaluation.withColumn("model_folder", F.lit(model_uri))
    store.table(f"{name}_evaluation").replace(record)
    stored_evaluation = store.read(f"{name}_evaluation")
    log.info("Fitted %s: %s", name, stored_evaluation.first().asDict())


def has_model(store: TableStore, name: str) -> bool:
    """Return whether a model has been published under ``name``."""
    return store.table(f"{name}_evaluation").exists


def load_model(store: TableStore, name: str) -> PipelineModel:
    """Load the latest model published under ``name``."""
    return PipelineModel.load(store.read(f"{name}_evaluation").first()["model_folder"])
