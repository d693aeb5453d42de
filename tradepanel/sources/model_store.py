"""Save and load fitted models."""

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from tradepanel.operators.model import ResidualModel
from tradepanel.settings import ForecastSettings
from tradepanel.sources import files

_TABLES = ("encodings", "pairs", "coefficients")


def save_model(model: ResidualModel, folder: str) -> None:
    """Write the model's tables as Parquet and its training settings as JSON metadata."""
    spark = model.coefficients.sparkSession
    metadata_path = f"{folder}/model.json"
    # Keep the metadata empty until all tables are written, so a partial model is never loaded.
    files.write_text(spark, metadata_path, "")
    for name in _TABLES:
        getattr(model, name).write.mode("overwrite").parquet(f"{folder}/{name}")
    metadata = {"by": list(model.by), "settings": asdict(model.settings)}
    files.write_text(spark, metadata_path, json.dumps(metadata, indent=2))


def load_model(spark: SparkSession, folder: str) -> ResidualModel:
    """Load a model written by `save_model`."""
    metadata_json = files.read_text(spark, f"{folder}/model.json")
    if not metadata_json:
        raise FileNotFoundError(f"There is no complete model in {folder}")
    metadata = json.loads(metadata_json)
    tables = {name: spark.read.parquet(f"{folder}/{name}") for name in _TABLES}
    settings = ForecastSettings.from_dict(metadata["settings"])
    return ResidualModel(**tables, settings=settings, by=tuple(metadata["by"]))
