"""Data sources and sinks: the portal, storage layers, models and reports."""
