"""Tests for the cabstand library."""
