"""Readers and writers at the edges: stored tables, landed exports, layers and the catalog."""
