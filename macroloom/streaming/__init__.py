"""Structured Streaming jobs.

Revisions of any age must be applied, so no job uses a watermark or drops late data. Each job stores
its checkpoint in its output folder and resumes from it on restart.
"""
