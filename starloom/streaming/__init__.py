"""File-stream loads: each arriving file is loaded exactly once, across restarts."""
