"""Aggregate tables for the analytics figures, and price driver analysis."""
