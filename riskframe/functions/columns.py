"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event-time text: a date, optionally followed by T or one space, a clock time,
# up to six fraction digits and a Z or +-HH:MM offset. The offset is ignored:
# the written wall-clock time is kept.
EVENT_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?$"
)

# Money is summed as a wide decimal, so totals do not depend on the order in
# which partitions are combined.
MONEY_TYPE = "decimal(38,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white-space characters trimmed from the ends of text fields.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_space(c) -> Column:
    """Strip leading and trailing white space of any kind (space, tab, newline)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_event_time(c) -> Column:
    """Parse event-time text into TIMESTAMP_NTZ; anything else, including
    impossible dates and clock times, gives null.

    One pattern check validates the layout; the parts are then read at fixed
    positions, so each row costs one regular-expression match."""
    s = trim_space(c)
    valid = s.rlike(EVENT_TIME_PATTERN)
    has_clock = F.length(s) > 10

    def num(pos, length):
        return F.substring(s, pos, length).cast("int")

    hour = F.when(has_clock, num(12, 2)).otherwise(F.lit(0))
    minute = F.when(has_clock, num(15, 2)).otherwise(F.lit(0))
    tail = F.substring(s, 20, 99)
    fraction = F.when(tail.startswith("."), F.substring_index(F.substring_index(F.substring_index(
        F.substring(tail, 2, 99), "Z", 1), "+", 1), "-", 1)).otherwise(F.lit(""))
    second = F.when(has_clock, F.concat(F.substring(s, 18, 2), F.lit("."), fraction, F.lit("0"))
                    .cast("decimal(8,6)")).otherwise(F.lit(0).cast("decimal(8,6)"))
    ok = valid & (hour <= 23) & (minute <= 59) & (second < 60)
    ts = F.try_make_timestamp_ntz(num(1, 4), num(6, 2), num(9, 2), hour, minute, second)
    return F.when(ok, ts).cast("timestamp_ntz")


def nan_to_null(c) -> Column:
    """NaN counts as missing everywhere in the library."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def present(c) -> Column:
    """True where a value is neither null nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def money(c) -> Column:
    """Amount as an exact decimal; NaN and null become null."""
    return nan_to_null(c).try_cast(MONEY_TYPE)


def signed_log(c) -> Column:
    """sign(x) * ln(1 + |x|): compresses heavy tails and keeps the sign."""
    x = nan_to_null(_col(c).cast("double"))
    return F.signum(x) * F.log1p(F.abs(x))


def md5_int(text) -> Column:
    """First 15 hex digits of the MD5 of the UTF-8 text, as a BIGINT. A stable,
    engine-independent hash for seeded splits."""
    return F.conv(F.substring(F.md5(_col(text)), 1, 15), 16, 10).cast("bigint")


def days_between(start, end) -> Column:
    """Whole days elapsed from ``start`` to ``end``, floored (negative when
    ``end`` is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
