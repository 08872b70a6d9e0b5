"""Data sources and sinks: exports, stored databases and the shared scratch directory."""
