"""Tables maintained incrementally with Structured Streaming.

No job here uses a watermark, so rows that arrive days late are still processed. Each job keeps its checkpoint
in its own folder and resumes from it without losing or duplicating rows.
"""
