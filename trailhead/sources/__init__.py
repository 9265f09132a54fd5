"""Readers that turn landed raw data (feed lines, JSON bodies, cells) into typed rows."""
