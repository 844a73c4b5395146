"""Compliance analytics for companies that inspect fire and life-safety equipment at customer sites.

Everything is a function from Spark DataFrames to a Spark DataFrame; see the
README for the list of reports, checks, measures, jobs and streams.
"""

from .model import Model, load_model

__all__ = ["Model", "load_model"]
