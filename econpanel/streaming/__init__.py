"""Streaming jobs that keep annual means current while observations arrive."""
