"""Warehouse, reports, forecasts and customer segments for a restaurant chain's orders, on Spark."""
