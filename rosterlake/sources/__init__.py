"""Data sources and sinks: input tables, databases, CSV drops and warehouse tables."""
