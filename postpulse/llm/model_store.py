"""Save and load fitted models, so that a model trained in one job can be reused by later jobs.

A saved model is a folder on any file system accessible to Spark. Bounded-size components are
stored in `model.json`, and tables that grow with the corpus are stored alongside it as Parquet.
Numbers keep full precision, so a loaded model produces identical scores. Nothing is pickled, so
loading never executes stored code.
"""

from __future__ import annotations

import json
from dataclasses import fields, is_dataclass
from typing import Any, TypeVar, get_args, get_origin, get_type_hints

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postpulse.llm.ngrams import Table
from postpulse.sources.folders import Folder

Model = TypeVar("Model")

_MODEL_FILE = "model.json"
_FORMAT = 1


def save(spark: SparkSession, model: object, path: str) -> None:
    """Save a toxicity, URL, personal-data or class model to `path`, which must not exist yet.

    `model.json` is written last, so partial output from a failed job cannot be loaded.
    """
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(f"{path} exists already")
    payload = {
        "kind": type(model).__name__,
        "format": _FORMAT,
        "parts": _serialise(model, folder),
    }
    folder.write_text(_MODEL_FILE, json.dumps(payload))


def load(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a `model_class` instance that `save` wrote to `path`."""
    folder = Folder(spark, path)
    if not (folder / _MODEL_FILE).exists():
        raise FileNotFoundError(f"{path} holds no model")
    payload = json.loads(folder.read_text(_MODEL_FILE))
    if (payload["kind"], payload["format"]) != (model_class.__name__, _FORMAT):
        raise ValueError(
            f"{path} holds a {payload['kind']} in format {payload['format']}"
        )
    return _deserialise(model_class, payload["parts"], folder)


def _serialise(value: Any, folder: Folder) -> Any:
    """Convert a model component to JSON values. DataFrames are written to `folder` instead."""
    if is_dataclass(value):
        field_names = (field.name for field in fields(value))
        return {
            name: _serialise(getattr(value, name), folder / name)
            for name in field_names
        }
    match value:
        case list():
            return [_serialise(item, folder / str(i)) for i, item in enumerate(value)]
        case Table():
            return _serialise(list(value.parts()), folder)
        case np.ndarray():
            return {
                "type": value.dtype.name,
                "shape": value.shape,
                "values": value.ravel().tolist(),
            }
        case pa.Array():
            return {"type": str(value.type), "values": value.to_pylist()}
        case pa.RecordBatch():
            return {
                name: _serialise(value[name], folder) for name in value.schema.names
            }
        case DataFrame():
            value.write.parquet(folder.path)
            return value.schema.toDDL()
    return value


def _deserialise(target_type: Any, data: Any, folder: Folder) -> Any:
    """Rebuild a component declared as `target_type` from the output of `_serialise`."""
    if is_dataclass(target_type):
        hints = get_type_hints(target_type)
        return target_type(
            **{
                name: _deserialise(hints[name], data[name], folder / name)
                for name in hints
            }
        )
    if get_origin(target_type) is list:
        return [
            _deserialise(*get_args(target_type), item, folder / str(i))
            for i, item in enumerate(data)
        ]
    if target_type is Table:
        return Table(*_deserialise(list[np.ndarray], data, folder))
    if target_type is np.ndarray:
        return np.array(data["values"], data["type"]).reshape(data["shape"])
    if target_type is pa.Array:
        return pa.array(data["values"], data["type"])
    if target_type is pa.RecordBatch:
        return pa.record_batch(
            {name: _deserialise(pa.Array, data[name], folder) for name in data}
        )
    if target_type is DataFrame:
        return folder.spark.read.schema(data).parquet(folder.path)
    return data
