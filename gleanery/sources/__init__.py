"""Data sources and sinks: file systems, stores, text files, databases and HTTP."""
