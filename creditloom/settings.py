"""Defaults shared by all jobs."""

from datetime import datetime

# UTC timestamp of the loan book extract. Jobs never read the wall clock, so runs are
# reproducible; pass ``as_of`` for an extract from another date.
DEFAULT_AS_OF = datetime(2025, 7, 1)

# A first installment still unpaid this many days after its due date counts as a default.
GRACE_DAYS = 5

# Random seed for all splits, samples and models.
SEED = 42

# Unpruned trees grow with the training set, and every scoring task holds a copy. Jobs that fit
# them sample at most this many training rows unless ``max_fit_rows`` overrides the limit.
MAX_FIT_ROWS = 50_000
