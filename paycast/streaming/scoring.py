"""The request-scoring stream: decode, route, score with the stored model, publish.

Two streaming queries read the request log, each with its own checkpoint:
one scores requests that carry an id and publishes predictions keyed by
request id, the other publishes dead letters (null key) for records without
one.  Both are stateless, so a restart resumes from the checkpoints: a file
sink loses and repeats no record, and every input record reaches exactly one
of the two outputs.  In a file sink each record has the partition and offset of
the request it answers, so none is used twice, however often the job restarts.  The model and its card are loaded once, by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paycast.functions.codec import LOG_PLACE
from paycast.functions.columns import utc_iso_seconds
from paycast.operators.regression import LOG_PREDICTION, original_scale
from paycast.sources.logs import LogLocation, write_log_stream
from paycast.spec import DEFAULT_SPEC, SurveySpec
from paycast.streaming import requests as R
from paycast.streaming.sinks import dead_letter_records, prediction_records

TARGET_UNIT = "annual salary"
STATUS_OK = "success"


@dataclass(frozen=True)
class ModelInfo:
    """What predictions say about the model that made them."""

    model_name: str
    model_version: str


def predictions(valid: DataFrame, model: PipelineModel, info: ModelInfo) -> DataFrame:
    """Scored requests in the published prediction layout; works on batches and streams."""
    scored = model.transform(valid)
    return scored.select(
        *(c for c in LOG_PLACE if c in valid.columns),
        "request_id",
        F.round(original_scale(F.col(LOG_PREDICTION)), 2).alias("prediction"),
        F.lit(TARGET_UNIT).alias("target_unit"),
        F.lit(info.model_name).alias("model_name"),
        F.lit(info.model_version).alias("model_version"),
        utc_iso_seconds(F.current_timestamp()).alias("processed_at"),
        F.lit(STATUS_OK).alias("status"),
    )


def start_scoring(requests: DataFrame, dead_source: DataFrame, model: PipelineModel, info: ModelInfo,
                  predictions_to: LogLocation, dead_letters_to: LogLocation, checkpoint_root: str,
                  available_now: bool = False, spec: SurveySpec = DEFAULT_SPEC,
                  normalise_missing: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the prediction and dead-letter queries over two reads of the request stream.

    ``available_now`` processes what is there and stops; otherwise the queries
    run until stopped.
    """
    valid = R.valid_requests(R.decode_requests(requests, spec), spec, normalise_missing)
    scored = prediction_records(predictions(valid, model, info))
    letters = dead_letter_records(R.dead_letters(R.decode_requests(dead_source, spec)))
    q_pred = write_log_stream(scored, predictions_to, f"{checkpoint_root}/predictions", "score_requests",
                              available_now)
    q_dead = write_log_stream(letters, dead_letters_to, f"{checkpoint_root}/dead_letters", "dead_letters",
                              available_now)
    return q_pred, q_dead
