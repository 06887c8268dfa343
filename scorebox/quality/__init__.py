"""Data quality: declarative checks, constraints that file storage cannot enforce, and cricket domain rules."""
