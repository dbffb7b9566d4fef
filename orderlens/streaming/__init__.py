"""Structured Streaming jobs."""

from .clean_orders import cleaned_order_stream, start_clean_orders, stream_clean_orders
from .order_totals import read_order_totals, start_order_totals

__all__ = ["cleaned_order_stream", "read_order_totals", "start_clean_orders", "start_order_totals", "stream_clean_orders"]
