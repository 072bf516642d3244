"""Structured Streaming jobs: shipment loads merged into silver as they arrive."""
