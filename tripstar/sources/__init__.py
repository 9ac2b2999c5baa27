"""Readers of raw inputs and the warehouse's tables."""
