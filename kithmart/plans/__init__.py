"""Pipelines that run multiple warehouse layers in sequence."""
