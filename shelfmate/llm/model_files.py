"""Persist fitted models as JSON on any Hadoop-compatible file system. Unlike pickle, loading cannot execute code."""

from __future__ import annotations

from dataclasses import fields, is_dataclass
from typing import Any, Self, get_args, get_origin, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from shelfmate.sources.files import Folder


class Saveable:
    """Mixin that adds JSON persistence to a dataclass of numbers, arrays, dictionaries and nested dataclasses."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Atomically write the model to a file named after its class. An existing model is never overwritten."""
        Folder(spark, folder).publish_json(
            f"{type(self).__name__}.json", _to_json(self)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return _from_json(Folder(spark, folder).read_json(f"{cls.__name__}.json"), cls)


def _to_json(value: Any) -> Any:
    if is_dataclass(value):
        return {
            field.name: _to_json(getattr(value, field.name)) for field in fields(value)
        }
    if isinstance(value, dict):
        return {key: _to_json(item) for key, item in value.items()}
    if isinstance(value, np.ndarray):
        return {
            "dtype": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    return value


def _from_json(data: Any, target_type: Any) -> Any:
    if is_dataclass(target_type):
        return target_type(
            **{
                name: _from_json(data[name], hint)
                for name, hint in get_type_hints(target_type).items()
            }
        )
    if get_origin(target_type) is dict:
        return {
            key: _from_json(item, get_args(target_type)[1])
            for key, item in data.items()
        }
    if target_type is np.ndarray:
        return np.array(data["values"], data["dtype"]).reshape(data["shape"])
    return data
