"""Versioned model storage. Each training run adds a version, and scoring loads the latest.

Each model consists of a few coefficients, stored as JSON and applied as a column expression.
Scoring therefore stays within Spark codegen and does not depend on the training session.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.session import generate_unique_name
from closebook.sources.folders import Folder
from closebook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LinearModel:
    """A linear function of named columns."""

    intercept: float
    slopes: dict[str, float]

    def value(self) -> Column:
        terms = (slope * F.col(name) for name, slope in self.slopes.items())
        return sum(terms, F.lit(self.intercept))


def save_model(warehouse: Warehouse, name: str, model: LinearModel) -> None:
    """Save `model` as the latest version of `name`."""
    _versions(warehouse, name).publish_text(
        f"{generate_unique_name()}.json", json.dumps(asdict(model))
    )


def load_model(warehouse: Warehouse, name: str) -> LinearModel:
    """Load the latest version of the model `name`."""
    versions = _versions(warehouse, name)
    latest_version = versions.last_name()
    if latest_version is None:
        raise FileNotFoundError(
            f"no {name} model has been saved under {warehouse.root}"
        )
    return LinearModel(**json.loads(versions.read_text(latest_version)))


def _versions(warehouse: Warehouse, name: str) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.root}/models/{name}")
