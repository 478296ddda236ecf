"""Column helpers used by the operators (all JVM-side expressions)."""

from benchscope.functions.rounding import r2, r3, round_exact
from benchscope.functions.units import micros_between, to_mib, to_ms, to_pct

__all__ = ["r2", "r3", "round_exact", "micros_between", "to_mib", "to_ms", "to_pct"]
