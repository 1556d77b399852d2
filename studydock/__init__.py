"""Extract, load and analyse study registry records with PySpark."""

__version__ = "0.1.0"
