"""Column roles of the survey and the wire layouts derived from them.

The survey's column roles are data, not code: a different survey with other
column names only needs another :class:`SurveySpec`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class SurveySpec:
    """Names the key, the feature roles, the target and the cleaning rules."""

    key: str = "ResponseId"
    # Single-choice answers, one-hot encoded, in feature-vector order.
    categorical: tuple[str, ...] = (
        "Country", "Age", "EdLevel", "RemoteWork", "DevType", "OrgSize", "Industry",
    )
    # Multi-choice answers joined by the delimiter, with their vocabulary caps,
    # in feature-vector order.
    multi_valued: tuple[tuple[str, int], ...] = (
        ("Employment", 10),
        ("LanguageHaveWorkedWith", 20),
        ("DatabaseHaveWorkedWith", 15),
        ("PlatformHaveWorkedWith", 15),
    )
    # Raw feature order of the survey export (the order of the modelling projection).
    raw_features: tuple[str, ...] = (
        "Country", "Age", "EdLevel", "Employment", "RemoteWork", "YearsCodePro",
        "DevType", "OrgSize", "Industry", "LanguageHaveWorkedWith",
        "DatabaseHaveWorkedWith", "PlatformHaveWorkedWith",
    )
    # Feature order of request and event messages on the wire.
    wire_features: tuple[str, ...] = (
        "Age", "Country", "EdLevel", "RemoteWork", "Employment", "DevType",
        "YearsCodePro", "OrgSize", "LanguageHaveWorkedWith", "Industry",
        "DatabaseHaveWorkedWith", "PlatformHaveWorkedWith",
    )
    numeric_raw: str = "YearsCodePro"
    numeric: str = "YearsCodeProNumeric"
    target: str = "ConvertedCompYearly"
    # Columns that can hold pay information, checked by the target audit.
    target_candidates: tuple[str, ...] = ("CompTotal", "Currency", "ConvertedCompYearly", "CompFreq")
    # Text sentinels of the experience answer and the numbers they stand for.
    sentinels: tuple[tuple[str, float], ...] = (
        ("Less than 1 year", 0.5),
        ("More than 50 years", 51.0),
    )
    # Text that counts as a missing answer after trimming spaces (case-sensitive).
    missing_markers: tuple[str, ...] = ("", "NA")
    delimiter: str = ";"
    fill_value: str = "Unknown"
    min_label: float = 1000.0
    max_label: float = 1_000_000.0
    label: str = "label"
    log_label: str = "log_label"
    feature_version: str = "onehot7-median1-multihot4-v1"

    @property
    def modelling_columns(self) -> list[str]:
        """The 12 features and the target, in raw order."""
        return [*self.raw_features, self.target]

    @property
    def text_features(self) -> list[str]:
        """The 11 text features in raw order."""
        return [c for c in self.raw_features if c != self.numeric_raw]

    @property
    def list_columns(self) -> list[str]:
        return [c for c, _ in self.multi_valued]

    @property
    def clean_columns(self) -> list[str]:
        """Column order of the clean training table."""
        return [*self.categorical, *self.list_columns, self.numeric, self.label, self.log_label]

    def request_schema(self) -> T.StructType:
        """Wire schema of a pay request."""
        fields = [T.StructField("request_id", T.StringType()), T.StructField("event_time", T.StringType())]
        fields += [self._wire_field(c) for c in self.wire_features]
        return T.StructType(fields)

    def event_schema(self) -> T.StructType:
        """Wire schema of a published survey event."""
        fields = [T.StructField("event_id", T.StringType()), T.StructField("event_time", T.StringType())]
        fields += [self._wire_field(c) for c in self.wire_features]
        fields.append(T.StructField(self.target, T.DoubleType()))
        return T.StructType(fields)

    def _wire_field(self, name: str) -> T.StructField:
        kind = T.DoubleType() if name == self.numeric_raw else T.StringType()
        return T.StructField(name, kind)


DEFAULT_SPEC = SurveySpec()

PREDICTION_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("target_unit", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("processed_at", T.StringType()),
    T.StructField("status", T.StringType()),
])

DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("source_topic", T.StringType()),
    T.StructField("raw_value", T.StringType()),
    T.StructField("error_reason", T.StringType()),
    T.StructField("received_at", T.StringType()),
])

# Record layout of a keyed message log (the layout Spark's Kafka source produces).
LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
