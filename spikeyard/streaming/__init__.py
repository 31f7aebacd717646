"""Structured Streaming jobs that update a warehouse as files arrive in a landing folder.

No job uses a watermark, because arbitrarily late rows must still be processed.
"""
