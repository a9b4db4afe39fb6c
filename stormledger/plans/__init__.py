"""Runnable jobs: each takes a session and a folder of landed tables.

A job reads the landed tables it needs, composes operators into one lazy
plan and returns the resulting DataFrame; jobs that build stored tables also
write them below the session's warehouse folder.
"""
