"""Structured Streaming jobs over the purchase revision feed and the hit feed.

Every job reads its feed as a file stream with the declared schema, keeps
its progress in a checkpoint folder (so a stopped job resumes where it left
off) and publishes a result table.  ``run_*`` functions process what is
available and stop (``Trigger.AvailableNow``); the same writers run
continuously with a processing-time trigger.
"""
