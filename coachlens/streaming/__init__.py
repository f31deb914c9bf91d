"""Structured Streaming jobs over checkpoint rows as they are written."""
