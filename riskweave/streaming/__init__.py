"""Structured Streaming jobs that score applications and maintain features as data arrives."""
