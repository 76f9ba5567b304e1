"""The jobs that users run.

Each takes a session and the ``source`` folder of raw tables, and returns a DataFrame. Jobs that
save something also take an ``output`` folder; without one they write to scratch space that lasts
until the application ends.
"""
