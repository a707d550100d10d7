"""Reusable column expressions and small DataFrame helpers."""

from cartwise.functions.dates import date_of_time_id, parse_day_first, time_id, weekday_index, weekday_name
from cartwise.functions.numeric import equal_width_histogram, ratio, round_half_up
from cartwise.functions.ranking import bounded_broadcast, global_rank
from cartwise.functions.text import clean_text, keyword_text, normalize_name, title_case

__all__ = [
    "parse_day_first", "time_id", "date_of_time_id", "weekday_name", "weekday_index",
    "round_half_up", "ratio", "equal_width_histogram", "global_rank", "bounded_broadcast",
    "clean_text", "normalize_name", "title_case", "keyword_text",
]
