"""Lazy, storage-agnostic DataFrame transformations. Missing numeric values must be represented as null."""
