"""Tests for the scorebox library."""
