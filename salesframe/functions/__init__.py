"""Column expressions shared by the jobs."""

from salesframe.functions.keys import NULL_KEY_PART, surrogate_key
from salesframe.functions.stages import ACCEPTED_STAGES, WON_STAGE, is_won_stage
from salesframe.functions.text import (
    email_domain,
    email_key,
    normalized_name,
    phone_key,
    strip_space,
    website_domain,
)
from salesframe.functions.time import PROJECT_TIME_ZONE, seconds_between, utc_to_local

__all__ = [
    "ACCEPTED_STAGES",
    "NULL_KEY_PART",
    "PROJECT_TIME_ZONE",
    "WON_STAGE",
    "email_domain",
    "email_key",
    "is_won_stage",
    "normalized_name",
    "phone_key",
    "seconds_between",
    "strip_space",
    "surrogate_key",
    "utc_to_local",
    "website_domain",
]
