"""Reconciles the opening hours that two delivery platforms publish for the same virtual restaurants."""

from kitchenclock.functions.sql import register_functions
from kitchenclock.operators.reconcile import reconcile_hours
from kitchenclock.operators.report import (
    counted_report,
    hours_mismatch_report,
    register_report,
)
from kitchenclock.operators.validation import StrictModeError
from kitchenclock.operators.windows import menu_feed_hours, rule_feed_hours
from kitchenclock.session import build_session
from kitchenclock.sources.inputs import Feeds, preview, read_feeds

__all__ = [
    "Feeds",
    "StrictModeError",
    "build_session",
    "counted_report",
    "hours_mismatch_report",
    "menu_feed_hours",
    "preview",
    "read_feeds",
    "reconcile_hours",
    "register_functions",
    "register_report",
    "rule_feed_hours",
]
