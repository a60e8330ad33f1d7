"""SQL expressions over event log columns."""

from ebbline.functions.clock import EPOCH, micros_between
from ebbline.schema import UNKNOWN

# Numeric sort key that orders events by ts, then event_id. Min and max over a number can use hash
# aggregation, whereas a struct would force Spark to sort the whole input first.
EVENT_SORT_KEY = (
    f"(CAST({micros_between(EPOCH, 'ts')} AS DECIMAL(19)) * {1 << 64} + event_id)"
)


def count_views(page: str) -> str:
    """Build an aggregate that counts the views of a page."""
    return f"count_if(page = {page!r})"


def first_view_ts(page: str) -> str:
    """Build an aggregate for the timestamp of a page's first view, or null if never viewed."""
    return f"min(IF(page = {page!r}, ts, NULL))"


def first_non_null(column: str, order_by: str) -> str:
    """Build an aggregate for a column's first non-null value, ordered by ``order_by``."""
    return f"min_by({column}, {order_by}) FILTER (WHERE {column} IS NOT NULL)"


def last_non_null(column: str, order_by: str) -> str:
    """Build an aggregate for a column's last non-null value, ordered by ``order_by``."""
    return f"max_by({column}, {order_by}) FILTER (WHERE {column} IS NOT NULL)"


def coalesce_unknown(text: str) -> str:
    """Replace null with the ``UNKNOWN`` category."""
    return f"coalesce({text}, {UNKNOWN!r})"


def extract_state(location: str) -> str:
    """Extract the first state code from a location, e.g. ``MO`` from ``Kansas City, MO-KS``."""
    states = f"substring_index({location}, ',', -1)"
    trimmed = rf"regexp_replace({states}, r'(?U)^\s+|(?<!\s)\s++\z', '')"
    return f"IF(contains({location}, ','), left({trimmed}, 2), {UNKNOWN!r})"


def parse_account_id(text: str) -> str:
    """Parse an account id from ASCII digits with optional space padding, or null if invalid."""
    return (
        rf"IF(trim({text}) RLIKE r'\A[0-9]+\z', try_cast(trim({text}) AS BIGINT), NULL)"
    )


def seeded_hash(seed: int, salt: str, *keys: str) -> str:
    """Return a uniform 64-bit hash that depends only on the seed, salt and keys.

    Unlike ``rand``, it is deterministic regardless of row order, partitioning or task retries.
    """
    return f"xxhash64({salt!r}, {seed}L, {', '.join(keys)})"


def seeded_uniform(seed: int, salt: str, *keys: str) -> str:
    """Scale ``seeded_hash`` to a uniform value in [0, 1)."""
    return f"(shiftrightunsigned({seeded_hash(seed, salt, *keys)}, 11) / {1 << 53})"
