"""Save and load fitted models for reuse across corpora and runs.

Each model is stored as a small JSON file in its own folder, on any file system Spark can access.
Unlike a pickle, loading it does not execute code.
"""

import json
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from histmart.llm.language import LanguageModel
from histmart.llm.toxicity import ToxicityModel
from histmart.sources.folders import Folder

Model = TypeVar("Model", LanguageModel, ToxicityModel)

_FILE = "model.json"


def save_model(
    spark: SparkSession, model: LanguageModel | ToxicityModel, path: str
) -> None:
    """Write a model atomically. Raise ``FileExistsError`` if the folder already contains one."""
    payload = {"kind": type(model).__name__, "fields": vars(model)}
    if not Folder(spark, path).create_text(
        _FILE, json.dumps(payload, default=_from_array)
    ):
        raise FileExistsError(f"{path} already holds a model")


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a saved model losslessly. Raise ``ValueError`` if its type is not ``model_cls``."""
    payload = json.loads(Folder(spark, path).read_text(_FILE), object_hook=_to_array)
    if payload["kind"] != model_cls.__name__:
        raise ValueError(
            f"{path} holds a {payload['kind']}, not a {model_cls.__name__}"
        )
    fields = payload["fields"].items()
    return model_cls(
        **{name: tuple(v) if isinstance(v, list) else v for name, v in fields}
    )


def _from_array(values: np.ndarray) -> dict:
    return {"dtype": values.dtype.name, "values": values.tolist()}


def _to_array(entry: dict) -> np.ndarray | dict:
    return np.array(entry["values"], entry["dtype"]) if "dtype" in entry else entry
