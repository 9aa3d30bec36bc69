"""The vital-sign risk classifier preset: column roles, classes, periods and rule-score constants.

Operators take these as parameters; this module only holds the defaults for the
vitals data model so that names and constants live in one place.
"""

from __future__ import annotations

# Model input features, in training order.
FEATURES = (
    "heart_rate",
    "respiratory_rate",
    "body_temperature",
    "oxygen_saturation",
    "systolic_blood_pressure",
    "diastolic_blood_pressure",
)

# Raw label column and its standardized name.
RAW_LABEL = "risk_category"
LABEL = "label"
RENAMES = {RAW_LABEL: LABEL}

# Columns a dataset must carry before it can be profiled or evaluated.
REQUIRED = ("patient_id",) + FEATURES + ("timestamp", LABEL)

POSITIVE = "high_risk"
NEGATIVE = "low_risk"
CLASSES = (POSITIVE, NEGATIVE)

# Raw spellings that map exactly onto a class (case-sensitive, after stripping).
CANONICAL_SPELLINGS = {
    "High Risk": POSITIVE,
    "high_risk": POSITIVE,
    "Low Risk": NEGATIVE,
    "low_risk": NEGATIVE,
}
# Stripped, case-insensitive texts that mean "no label".
MISSING_LABEL_TEXTS = ("", "nan", "none", "<na>")

# Lenient spellings (after strip and lower-case).
LENIENT_POSITIVE = ("high risk", "high_risk", "positive", "1")
LENIENT_NEGATIVE = ("low risk", "low_risk", "negative", "0")

# Column roles for the catalogue.
TRACEABILITY = ("patient_id", "timestamp", "record_id")
QUALITY_REFERENCE = ("age", "gender", "weight_kg", "height_m")

# Baseline is before this UTC instant, current from it on.
CURRENT_START = "2026-03-16 00:00:00"

OPERATING_THRESHOLD = 0.5
MIN_CLASS_SUPPORT = 30

# Default monitoring limits, used when a limits table does not name them.
SNAPSHOT_LIMITS = {
    "error_rate_delta": 0.03,
    "latency_delta_ms": 100.0,
    "positive_rate_delta": 0.15,
    "mean_score_delta": 0.10,
}
DRIFT_LIMITS = {"mean_shift_ratio": 0.1, "histogram_distance": 0.25}
RELEASE_LIMITS = {
    "minimum_precision": 0.6,
    "minimum_recall": 0.6,
    "maximum_error_rate": 0.05,
    "maximum_latency_average_ms": 250.0,
}

# Hinge rule score: base 0.08; per feature (default, excess as (sign, pivot), scale, weight).
# excess = sign * (x - pivot); term = max(excess, 0) / scale * weight.
HINGE_BASE = 0.08
HINGE_TERMS = (
    ("heart_rate", 80.0, 1.0, 80.0, 120.0, 0.28),
    ("respiratory_rate", 16.0, 1.0, 16.0, 30.0, 0.18),
    ("body_temperature", 36.5, 1.0, 37.0, 4.0, 0.12),
    ("oxygen_saturation", 96.0, -1.0, 96.0, 16.0, 0.30),
    ("systolic_blood_pressure", 120.0, 1.0, 130.0, 70.0, 0.12),
)

# Component rule score: base 0.10; term = clip(excess, 0, scale) / scale * weight.
COMPONENT_BASE = 0.10
COMPONENT_TERMS = (
    ("heart_rate", 75.0, 1.0, 60.0, 39.0, 0.70),
    ("respiratory_rate", 15.0, 1.0, 12.0, 7.0, 0.06),
    ("body_temperature", 36.7, 1.0, 36.0, 2.0, 0.04),
    ("oxygen_saturation", 98.0, -1.0, 98.5, 4.0, 0.06),
    ("systolic_blood_pressure", 124.0, 1.0, 115.0, 25.0, 0.04),
)
SCORE_FLOOR = 0.01
SCORE_CEILING = 0.99

# Default score bucket edges for monitoring.
SCORE_EDGES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)

# Prediction event fields in log order; the first ten are required.
EVENT_FIELDS = (
    ("timestamp", "string"),
    ("request_id", "string"),
    ("trace_id", "string"),
    ("model_version", "string"),
    ("score", "double"),
    ("threshold", "double"),
    ("prediction", "string"),
    ("latency_ms", "double"),
    ("status_code", "int"),
    ("validation_failure", "boolean"),
    ("client_id", "string"),
    ("source_system", "string"),
    ("failed_field", "string"),
    ("error_category", "string"),
    ("error_detail", "string"),
    ("owner", "string"),
)
REQUIRED_EVENT_FIELDS = tuple(name for name, _ in EVENT_FIELDS[:10])

# Trace template: (name, client service, server service); offsets and durations are in traces.py.
TRACE_STAGES = (
    ("POST /predict", "caller", "serving"),
    ("validate_payload", "serving", "validator"),
    ("score_model", "serving", "model runtime"),
    ("emit_observability", "serving", "telemetry pipeline"),
)
