"""pagewise: reader-engagement analytics for paged content on Apache Spark.

Brochure clicks, page turns, viewer enters and exits are joined through the
click that started them, weighted by the pages on screen, and summarised per
user, click, brochure and day.  Every operator is a function from DataFrames
to DataFrames built from Spark SQL expressions, so Catalyst plans, prunes and
pushes filters down; only the sink, job and streaming helpers run actions.
"""

from pagewise.schemas import (
    CLICK_SCHEMA,
    LOG_TABLES,
    PAGE_ENTER_SCHEMA,
    PAGE_EXIT_SCHEMA,
    PAGE_TURN_SCHEMA,
    SUMMARY_SCHEMA,
)

__all__ = [
    "CLICK_SCHEMA",
    "LOG_TABLES",
    "PAGE_ENTER_SCHEMA",
    "PAGE_EXIT_SCHEMA",
    "PAGE_TURN_SCHEMA",
    "SUMMARY_SCHEMA",
]
