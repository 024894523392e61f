"""Reusable DataFrame steps: cleaning, fitting, statistics, sampling, models."""
