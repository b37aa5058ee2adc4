"""Scans of raw inputs and the lake's sinks."""
