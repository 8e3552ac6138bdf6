"""Warehouse monitoring jobs.

These jobs evaluate past runs and do not trigger any loads. Common inputs:

* ``runs``: one row per load, with ``run_id``, ``process``, ``table_id``, ``ran_at`` and ``failed``.
* ``processes``: one row per ``process`` with an ``active`` flag and a schedule, given as either
  ``month_days`` (a comma-separated list such as ``1, 16``) or ``every_days``.
"""
