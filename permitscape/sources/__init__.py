"""Readers for raw tables and incoming batches; writers for layers, reports and merged tables."""
