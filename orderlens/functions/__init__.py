"""Column expressions: line revenue and exact rounding, text cleaning, date reading."""

from .dates import parse_order_date, start_of_day, with_order_dates
from .revenue import REVENUE_TYPE, exact_ratio, line_revenue, money
from .text import clean_name, is_valid_email, strip_white_space, title_case

__all__ = [
    "REVENUE_TYPE", "clean_name", "exact_ratio", "is_valid_email", "line_revenue", "money",
    "parse_order_date", "start_of_day", "strip_white_space", "title_case", "with_order_dates",
]
