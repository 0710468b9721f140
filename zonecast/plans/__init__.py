"""Pipelines composed from the operators: model steps, staged runs and persisted state."""
