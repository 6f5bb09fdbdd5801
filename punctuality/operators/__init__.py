"""Relational operators: cleaning, reports, record maintenance and sketches."""
