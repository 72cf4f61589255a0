"""Table definitions for ML features, scores and evaluations in the maintenance schema."""

from __future__ import annotations

from haulyard.sources.warehouse import Table

TRUCK_FEATURES = Table(
    "truck_features", "silver", "Features keyed by truck_id and feature_date"
)

HOLDOUT_SCORES = Table(
    "failure_model_holdout_scores",
    "gold",
    "Each model's probability for each held-out reading",
)
PREDICTIONS = Table(
    "equipment_failure_predictions",
    "gold",
    "The nightly failure risk of each truck, from its latest reading",
    partition_by="score_date",
)
ALERTS = Table(
    "equipment_failure_alerts",
    "gold",
    "The trucks that a nightly run found at high risk",
    partition_by="score_date",
)
READING_SCORES = Table(
    "reading_risk_scores",
    "gold",
    "The failure risk of each reading, scored as it arrived",
)
BREAKDOWN_EXAMPLES = Table(
    "breakdown_training_set",
    "silver",
    "Monthly signs of each truck and whether it then failed",
)
BREAKDOWN_SCORES = Table(
    "maintenance_risk_scores",
    "gold",
    "Each truck's chance, on the first of a month, of a failure within 30 days",
    partition_by="score_date",
)
HEALTH_SCORES = Table("equipment_health_scores", "gold", "One health score per truck")
