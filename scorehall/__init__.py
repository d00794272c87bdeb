"""Scoring, ranking and analysis of practice exams on Apache Spark."""

__version__ = "0.1.0"
