"""Batch jobs: each reads its inputs, applies operators and commits its output."""
