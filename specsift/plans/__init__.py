"""Composed stages: the cleaning pipeline, its outputs and the views shared across jobs."""
