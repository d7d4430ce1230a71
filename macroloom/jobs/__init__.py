"""Stateful and publishing jobs. Each run commits a single version, so an interrupted run is safe to retry."""
