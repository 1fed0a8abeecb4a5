"""Load, encode, cluster and classify traffic stop records with PySpark."""

__version__ = "0.1.0"
