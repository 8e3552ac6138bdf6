"""Consolidation of the group's accounting ledgers.

Each ledger is a separate database whose company IDs start at 1. Inputs contain rows from all
ledgers, with the ledger ID in ``ledger`` and the ledger-local company ID in ``company``.
"""
