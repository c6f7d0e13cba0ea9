"""Structured Streaming: watermarked alert feed and trailing KPIs, resumable loads."""
