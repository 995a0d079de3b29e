"""Base classes that make dataclasses into ``pyspark.ml`` estimators and persistable models.

A saved model is a self-contained directory with one JSON metadata file and a Parquet table for each
DataFrame that the model holds. Nothing is pickled.
"""

import dataclasses
import json
from datetime import date
from importlib import import_module
from itertools import count
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gablecast.sources import files
from gablecast.sources.outputs import current

# Where ``pyspark.ml`` looks for the class of a stage when it loads a saved pipeline.
_METADATA_FILE = "metadata/part-00000"
_LOADABLE_PACKAGES = ("gablecast.", "pyspark.ml.")


class Learner(Estimator):
    """An estimator whose parameters are its dataclass fields."""

    def __post_init__(self) -> None:
        super().__init__()


class Fitted(Model, MLWritable, MLReadable):
    """A model that stores all of its fitted state in dataclass fields."""

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, model: Fitted) -> None:
        super().__init__()
        self._model = model
        self._parts = (f"parts/{index}" for index in count())

    def saveImpl(self, path: str) -> None:
        """Save the model, writing the metadata last so that a partial save cannot be loaded."""
        metadata_json = json.dumps(self._describe(self._model, path))
        files.write_text(self.sparkSession, f"{path}/{_METADATA_FILE}", metadata_json)

    def _describe(self, value: Any, path: str) -> Any:
        class_name = f"{type(value).__module__}.{type(value).__name__}"
        if dataclasses.is_dataclass(value):
            fields = {f.name: getattr(value, f.name) for f in dataclasses.fields(value)}
            return {"class": class_name, "fields": self._describe(fields, path)}
        if isinstance(value, DataFrame):
            part = next(self._parts)
            value.write.parquet(f"{path}/{part}")
            return {"table": part, "schema": value.schema.jsonValue()}
        if isinstance(value, MLWritable):
            part = next(self._parts)
            value.save(f"{path}/{part}")
            return {"class": class_name, "model": part}
        if isinstance(value, dict):
            return {
                "mapping": {
                    key: self._describe(item, path) for key, item in value.items()
                }
            }
        if isinstance(value, list | tuple):
            return [self._describe(item, path) for item in value]
        if isinstance(value, np.ndarray):
            return {
                "array": value.tolist(),
                "dtype": value.dtype.name,
                "shape": value.shape,
            }
        if isinstance(value, date):
            return {"date": value.isoformat()}
        return value


class _ModelReader(MLReader):
    def __init__(self, expected_type: type) -> None:
        super().__init__()
        self._expected = expected_type

    def load(self, path: str) -> Fitted:
        path = current(self.sparkSession, path)
        metadata = json.loads(
            files.read_text(self.sparkSession, f"{path}/{_METADATA_FILE}")
        )
        model = self._restore(metadata, path)
        if not isinstance(model, self._expected):
            raise TypeError(
                f"{path} holds a {type(model).__name__}, not {self._expected.__name__}"
            )
        return model

    def _restore(self, metadata: Any, path: str) -> Any:
        match metadata:
            case {"class": class_name, "fields": fields}:
                return _find_class(class_name)(**self._restore(fields, path))
            case {"class": class_name, "model": part}:
                return _find_class(class_name).load(f"{path}/{part}")
            case {"table": part, "schema": schema}:
                reader = self.sparkSession.read.schema(StructType.fromJson(schema))
                return reader.parquet(f"{path}/{part}")
            case {"mapping": items}:
                return {key: self._restore(item, path) for key, item in items.items()}
            case {"array": items, "dtype": dtype, "shape": shape}:
                return np.array(items, dtype).reshape(shape)
            case {"date": iso_date}:
                return date.fromisoformat(iso_date)
            case list():
                return [self._restore(item, path) for item in metadata]
        return metadata


def _find_class(qualified_name: str) -> type:
    module, _, class_name = qualified_name.rpartition(".")
    if module.startswith(_LOADABLE_PACKAGES):
        cls = getattr(import_module(module), class_name, None)
        if isinstance(cls, type) and cls.__module__ == module:
            return cls
    raise ValueError(f"a saved model may not hold a {qualified_name}")
