"""Labels and per-user features computed from an event log.

All transformations ignore rows with a null ``user_id``, count duplicate rows, compare strings
exactly, and order each user's events by ``ts`` and then ``event_id``.
"""
