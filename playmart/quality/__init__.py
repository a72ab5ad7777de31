"""Constraint checks and audits of data dropped during the load."""
