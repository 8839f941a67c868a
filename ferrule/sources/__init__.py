"""Readers, cleaning loaders, caches, model storage and metric sinks."""
