"""Opportunity stage values and the tests built on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard opportunity stages; any other text (including other case or
# spacing) fails the accepted-values test.
ACCEPTED_STAGES: tuple[str, ...] = (
    "Prospecting",
    "Qualification",
    "Needs Analysis",
    "Value Proposition",
    "Id. Decision Makers",
    "Perception Analysis",
    "Proposal/Price Quote",
    "Negotiation/Review",
    "Closed Won",
    "Closed Lost",
)

# A deal counts as won when its stage is exactly this text.
WON_STAGE = "Closed Won"


def is_won_stage(stage: str | Column = "stagename") -> Column:
    """True when the stage is exactly 'Closed Won' (case and spaces matter); NULL stays NULL."""
    c = F.col(stage) if isinstance(stage, str) else stage
    return c == F.lit(WON_STAGE)
