"""Persist fitted models as JSON and native Spark ML files on any file system that Spark can access."""

import json

import numpy as np
from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from leaksift.sources.folders import Folder


def save_model(
    spark: SparkSession, path: str, kind: str, params: dict, **stages: MLWritable
) -> None:
    """Save a model to the new folder ``path``. ``params`` are written last, so a partial save cannot be loaded."""
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(path)
    for name, stage in stages.items():
        stage.save(f"{folder.path}/{name}")
    folder.write_note(f"{kind}.json", json.dumps(params, default=np.ndarray.tolist))


def load_model_params(spark: SparkSession, path: str, kind: str) -> dict:
    """Load the parameters written by :func:`save_model`. Arrays are returned as lists."""
    params_json = Folder(spark, path).read_note(f"{kind}.json")
    if params_json is None:
        raise FileNotFoundError(f"{path} holds no complete {kind} model")
    return json.loads(params_json)
