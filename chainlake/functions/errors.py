"""Classify node and store errors as retryable or permanent."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MAX_ATTEMPTS = 5

# A node error is transient if its message contains one of these. Matching is case- and whitespace-sensitive.
TRANSIENT_NODE_ERRORS = (
    "timeout",
    "context deadline",
    "429",
    "504",
    "header not found",
    "no response",
    "connection reset by peer",
)

# The SQLSTATE class of integrity constraint violations, which are deterministic and would fail again on retry.
CONSTRAINT_VIOLATION_CLASS = "23"


def is_retryable_node_error(message: str) -> Column:
    """Check whether the message matches a known transient error. A null message is not retryable."""
    is_transient = " OR ".join(
        f"contains({message}, '{substring}')" for substring in TRANSIENT_NODE_ERRORS
    )
    return expr(f"coalesce({is_transient}, false)")


def is_retryable_store_error(sql_state: str) -> Column:
    """Check that the error is not a constraint violation. A null SQLSTATE (e.g. a lost connection) is retryable."""
    return expr(f"startswith({sql_state}, '{CONSTRAINT_VIOLATION_CLASS}') IS NOT TRUE")
