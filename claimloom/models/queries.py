"""Entry points that run the models on the tables stored in a data directory.

Models are saved under ``out_dir``, which defaults to scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.defaults import SCORE_FROM
from claimloom.models import outcomes, segments
from claimloom.sources.folders import read_stored_tables
from claimloom.sources.store import open_output_store


def denial_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict denial probability for recent and pending claims, training on earlier claims."""
    store = open_output_store(spark, out_dir)
    return outcomes.denial_risk_model(
        read_stored_tables(spark, data_dir), SCORE_FROM, store
    )


def late_delivery_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict late-delivery probability for recent shipments, training on earlier shipments."""
    store = open_output_store(spark, out_dir)
    return outcomes.late_delivery_model(
        read_stored_tables(spark, data_dir), SCORE_FROM, store
    )


def patient_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign every patient with a claim to one of five segments."""
    return segments.patient_segments(
        read_stored_tables(spark, data_dir), open_output_store(spark, out_dir)
    )
