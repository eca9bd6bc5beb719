"""Batch jobs: each reads its inputs from paths, applies operators and commits its outputs."""
