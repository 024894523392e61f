"""Readers for the landing tables and the workspace that stores derived tables."""

from brasa.sources.detections import (
    MISSING_TOKENS,
    read_centroids,
    read_partner_raw,
    read_raw_detections,
    read_risk_scores,
)
