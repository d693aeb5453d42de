"""Streaming jobs that incrementally update stored tables as files arrive.

Trade data is revised for years, so no job uses a watermark to drop late rows. Each `start`
function takes a streaming DataFrame and a dedicated folder. When restarted with the same folder,
a job resumes from its checkpoint without losing or duplicating rows.
"""
