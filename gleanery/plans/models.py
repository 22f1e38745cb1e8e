"""Persist fitted models in a store alongside the tables they scored."""

import uuid

from pyspark.ml import PipelineModel

from gleanery.sources.store import Commit, Snapshot


def save_model(commit: Commit, name: str, model: PipelineModel) -> None:
    """Save a model to a new directory. It becomes the current version when the commit is published."""
    path = f"{commit.store.path}/_models/{name}/{uuid.uuid4().hex}"
    model.save(path)
    commit.marks[f"model.{name}"] = path


def load_model(snapshot: Snapshot, name: str) -> PipelineModel:
    return PipelineModel.load(snapshot.marks[f"model.{name}"])
