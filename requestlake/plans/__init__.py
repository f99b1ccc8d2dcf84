"""Pipeline jobs that chain operators between sources and sinks."""
