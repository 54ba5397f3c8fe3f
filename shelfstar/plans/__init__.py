"""Plans: the loads and pipelines composed from operators, sources and sinks."""
