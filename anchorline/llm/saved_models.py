"""Fitted models and indexes as folders, so that one job fits them and later jobs apply them.

    <path>/model.json     the kind of model, and its numbers and word lists
    <path>/<field>.npy    each array, in NumPy's file format
    <path>/<field>/       each table, as Parquet

This serves `LanguageModel`, `ToxicityModel`, `QualityModel` and the neighbours' `Forest`. Nothing
is pickled, so loading runs no code from the folder. `model.json` comes last, so a folder that has
it is complete.
"""

import json
from dataclasses import fields, is_dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from anchorline.llm.storage import create_file, create_folder, resolve_uri, open_file
from anchorline.sources.files import publish_text, read_text, require_present

_METADATA_FILE = "model.json"


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a model to a path. Raises `FileExistsError` if the path is taken."""
    folder = create_folder(spark, path)
    values = {}

    def save(part: object, prefix: str) -> None:
        for field in fields(part):
            name = prefix + field.name
            value = getattr(part, field.name)
            if is_dataclass(field.type):
                save(value, f"{name}.")
            elif field.type is DataFrame:
                value.write.parquet(f"{path}/{name}")
            elif field.type is np.ndarray:
                with create_file(f"{folder}/{name}.npy") as out:
                    np.save(out, value.astype(str) if value.dtype == object else value)
            else:
                values[name] = value

    save(model, "")
    description = {"kind": type(model).__name__, "values": values}
    publish_text(spark, f"{path}/{_METADATA_FILE}", json.dumps(description, indent=1))


def load_model[Model](spark: SparkSession, kind: type[Model], path: str) -> Model:
    """The model that `save_model` wrote.

    Raises `FileNotFoundError` for an unfinished folder, and `ValueError` for another kind of model.
    """
    require_present(spark, f"{path}/{_METADATA_FILE}")
    description = json.loads(read_text(spark, f"{path}/{_METADATA_FILE}"))
    if description["kind"] != kind.__name__:
        raise ValueError(f"{path} holds a {description['kind']}, not a {kind.__name__}")
    folder = resolve_uri(spark, path)

    def load(part: type, name: str) -> object:
        if is_dataclass(part):
            prefix = f"{name}." if name else ""
            return part(
                *(load(field.type, prefix + field.name) for field in fields(part))
            )
        if part is DataFrame:
            return spark.read.parquet(f"{path}/{name}")
        if part is np.ndarray:
            with open_file(f"{folder}/{name}.npy") as stored:
                return np.load(stored)
        return description["values"][name]

    return load(kind, "")
