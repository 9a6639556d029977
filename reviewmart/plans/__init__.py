"""Batch jobs, one package per subject area. Each has a ``queries`` module that runs them on a data folder."""
