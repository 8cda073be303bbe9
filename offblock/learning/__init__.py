"""Predictive models and clustering."""
