"""Readers and writers: tables, sentence files, manifests, models, metrics."""
