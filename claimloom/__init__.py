"""Claimloom: load, validate, audit and analyse pharmacy insurance claims on Apache Spark."""

__version__ = "0.1.0"
