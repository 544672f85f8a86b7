"""Apache Spark pipelines that load player accounts from an operational database into tested warehouse tables."""

__version__ = "0.1.0"
