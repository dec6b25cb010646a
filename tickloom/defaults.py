"""Default parameter values for the registered jobs."""

from datetime import date, datetime

POLL_SECONDS = 300
# A series counts as continuous if at most one consecutive poll is missing.
GAP_SECONDS = 2 * POLL_SECONDS
# Assets per snapshot message, and rows per rank table.
PAGE_SIZE = 100

LEADER_ID = "vorlith"
LEADER_SYMBOL = "VORL"
CHART_SYMBOLS = ("VORL", "QUEM", "TESD", "OMBX", "HALX")

REPORT_FROM = date(2025, 3, 20)
REPORT_TO = date(2025, 3, 27)
REPORT_DAY = date(2025, 3, 28)
TRAINING_CUTOFF = date(2025, 3, 24)
SECOND_LOAD_AT = datetime(2025, 3, 20)
FIRST_REFRESH_AT = datetime(2025, 3, 12)
SECOND_REFRESH_AT = datetime(2025, 3, 22)

BACKFILL_ACTOR = "backfill"
REFILL_ACTOR = "refill"
BACKFILL_AT = datetime(2025, 4, 7)
