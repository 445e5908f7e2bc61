"""Analyses of revenue, prices, stays, occupancy and amenities.

Most take ``nights``: one row per listing and date, built by ``models.calendar.nights_from_records`` from
raw records or by ``nights_from_daily`` from a stored daily calendar. ``listings`` is the cleaned listings
or the listing dimension, and ``history`` is the amenity history or its substitute, ``amenity_periods``.
"""
