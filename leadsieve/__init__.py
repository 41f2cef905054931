"""Rank CRM leads by contact priority on Spark and explain each ranking."""

__version__ = "0.1.0"
