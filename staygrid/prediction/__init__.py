"""Predictive models for price, demand and amenity value."""
