"""Log records written by the scoring stream: predictions keyed by request id, dead letters unkeyed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paycast.functions.codec import log_records
from paycast.spec import DEAD_LETTER_SCHEMA, PREDICTION_SCHEMA

PREDICTION_TOPIC = "comp_predictions"
DEAD_LETTER_TOPIC = "comp_dead_letters"


def prediction_records(predictions: DataFrame) -> DataFrame:
    return log_records(predictions, PREDICTION_SCHEMA.names, PREDICTION_TOPIC, "request_id")


def dead_letter_records(letters: DataFrame) -> DataFrame:
    return log_records(letters, DEAD_LETTER_SCHEMA.names, DEAD_LETTER_TOPIC)
