"""Structured Streaming jobs that update tables incrementally as files arrive.

Deliveries can arrive weeks late and must still be processed, so no job uses a watermark. Each job resumes
from its checkpoint directory without losing or duplicating records.
"""
