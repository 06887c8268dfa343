"""Dashboard panels and detailed reports built on the star schema."""
