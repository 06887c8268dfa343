"""Opponent-adjusted player and team ratings."""
