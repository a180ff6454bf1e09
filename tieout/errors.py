"""Custom exceptions raised by jobs."""


class FeedError(ValueError):
    """Raised to abort a job when an input is missing, is empty or lacks a required column."""
