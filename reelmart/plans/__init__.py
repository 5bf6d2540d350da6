"""Pipelines that orchestrate multiple warehouse layers."""
