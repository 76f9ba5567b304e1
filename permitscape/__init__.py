"""Spark analytics for a city's building permits, tax lots, transit stations and property sales."""
