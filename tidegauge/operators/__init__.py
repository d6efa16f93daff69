"""Transformations of the observation table: indicators, layers, checks, audits and studies."""
