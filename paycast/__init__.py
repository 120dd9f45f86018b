"""paycast: survey-to-prediction pay analytics on Spark.

Profiles and cleans a developer-pay survey, encodes its categorical and
multi-valued answers without leakage, tunes and compares Spark ML regressors
by cross-validation, publishes rows as keyed JSON log records, and scores
request logs in batch or as a Structured Streaming job with dead-letter routing.

Every operator is a lazy ``DataFrame -> DataFrame`` function; only model fits
and sinks run jobs, and only model-sized results (labels, vocabularies,
medians, metrics) ever reach the Spark driver.
"""

from paycast.spec import SurveySpec, DEFAULT_SPEC

__all__ = ["SurveySpec", "DEFAULT_SPEC"]
