"""Predefined queries that replay a table from a data folder through a streaming job and return the final result."""

from __future__ import annotations

import datetime as dt
import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staygrid.analyses.queries import REVENUE_AMENITY
from staygrid.models.calendar import DAILY_LAYOUT
from staygrid.models.market import AS_OF, Market
from staygrid.runtime import run_concurrently
from staygrid.sources.tables import read_table
from staygrid.sources.warehouse import Warehouse
from staygrid.streaming.amenities import CurrentAmenities
from staygrid.streaming.bookings import BookingEvents, BookingPace, LiveRevenue
from staygrid.streaming.calendar import CalendarIngest, LiveCalendar
from staygrid.streaming.job import StreamJob
