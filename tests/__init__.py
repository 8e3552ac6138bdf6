"""Tests for the fleetwatt library."""
