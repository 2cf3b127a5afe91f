"""Column functions: posting text rules, times, keyword shaping and skill matching."""

from .keywords import coerce_score, flatten_keywords
from .text import (
    clean_title,
    collapse_ws,
    derive_seniority,
    experience_fallback,
    extract_city,
    is_blank,
    normalize_key,
    strip_ws,
    whole_term_pattern,
)
from .times import parse_instant, parse_published, render_utc, window_seconds

__all__ = [
    "clean_title",
    "coerce_score",
    "collapse_ws",
    "derive_seniority",
    "experience_fallback",
    "extract_city",
    "flatten_keywords",
    "is_blank",
    "normalize_key",
    "parse_instant",
    "parse_published",
    "render_utc",
    "strip_ws",
    "whole_term_pattern",
    "window_seconds",
]
