"""Evaluation reports, stored alongside the model they describe."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from editpulse.sources.files import FileSystem

log = logging.getLogger(__name__)


def write_report(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's evaluation metrics and write them to ``report.json`` in ``model_dir``."""
    log.info("Quality of the model in %s: %s", model_dir, metrics)
    FileSystem(spark).create_text(
        f"{model_dir}/report.json", json.dumps(metrics, indent=2)
    )


def read_report(spark: SparkSession, model_dir: str) -> dict[str, float | None]:
    """Read the metrics written by :func:`write_report`."""
    return json.loads(FileSystem(spark).read_text(f"{model_dir}/report.json"))
