"""Structured Streaming jobs: topic loads, landed-file loads, live quotes and bars."""
