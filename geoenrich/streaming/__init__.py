"""Structured Streaming versions of the enrichment and of the running reports.

Each function starts a streaming query over a folder of files and returns the handle.
With ``available_now`` the query processes everything present and stops, which makes a
scheduled run behave like a resumable batch job: the checkpoint remembers which files
are done, so the next run picks up only new ones.
"""
