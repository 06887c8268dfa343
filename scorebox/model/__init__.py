"""Transforms from raw records to the star schema, with audits of the data they drop."""
