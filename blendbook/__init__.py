"""Spark jobs that run a prediction competition: scoring, blending, prizes, metering and billing."""
