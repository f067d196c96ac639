"""Visit and claim analytics for a hospital network, on Apache Spark."""

__version__ = "0.1.0"
