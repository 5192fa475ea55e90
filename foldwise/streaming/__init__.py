"""Structured Streaming jobs that apply statistics fitted on the batch study table to arriving scans."""
