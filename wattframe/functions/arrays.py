"""Column expressions over short numeric arrays (one day's profile).

All helpers return :class:`pyspark.sql.Column` objects built from Spark's
higher-order functions, so the work stays in the JVM next to the data.

A lambda body is evaluated once per array element, and Catalyst will happily
inline a column computed in an earlier projection into such a body.  Any
non-trivial value a body needs (a mean, another array) is therefore bound once
with :func:`let`, which turns it into a lambda variable evaluated once per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a bound variable."""
    return F.get(F.transform(F.array(value), body), 0)


def pairwise_sum_sql(terms: list[str]) -> str:
    """SQL text summing ``terms`` in NumPy's pairwise order, so results match it bit for bit.

    Below 8 terms the sum is sequential; up to 128 terms it keeps 8 interleaved
    partial sums and adds them as a balanced tree, then the rest in order;
    longer lists are split in two at a multiple of 8.
    """
    n = len(terms)
    if n == 0:
        return "CAST(0 AS DOUBLE)"
    if n < 8:
        total = "CAST(0 AS DOUBLE)"
        for t in terms:
            total = f"({total} + {t})"
        return total
    if n <= 128:
        acc = list(terms[:8])
        i = 8
        while i < n - (n % 8):
            for j in range(8):
                acc[j] = f"({acc[j]} + {terms[i + j]})"
            i += 8
        total = f"((({acc[0]} + {acc[1]}) + ({acc[2]} + {acc[3]})) + (({acc[4]} + {acc[5]}) + ({acc[6]} + {acc[7]})))"
        for t in terms[i:]:
            total = f"({total} + {t})"
        return total
    half = n // 2
    half -= half % 8
    return f"({pairwise_sum_sql(terms[:half])} + {pairwise_sum_sql(terms[half:])})"


def slots_sum(column: str, indices: list[int], term: str = "{x}") -> Column:
    """Pairwise sum over the given slots of an array column, as one SQL expression.

    ``term`` is SQL text in which ``{x}`` stands for the slot's value, e.g.
    ``"({x} - _mean) * ({x} - _mean)"``.  The column must be a named column
    (not a lambda variable).
    """
    return F.expr(pairwise_sum_sql([term.format(x=f"`{column}`[{i}]") for i in indices]))


def first_differences(arr: Column) -> Column:
    """Element i is arr[i] - arr[i-1]; element 0 is NULL.  Same length as arr."""
    return let(arr, lambda a: F.transform(a, lambda x, i: F.when(i > 0, x - F.get(a, i - 1))))


def _run_state(runs: Column, cur: Column) -> Column:
    return F.struct(runs.alias("runs"), cur.alias("cur"))


def run_lengths(flags: Column) -> Column:
    """Lengths of the maximal runs of true flags, in order; ``[0]`` if there is none.

    A NULL flag counts as false.
    """
    zero = _run_state(F.array_repeat(F.lit(0), 0), F.lit(0))

    def step(acc, flag):
        closed = F.when(acc["cur"] > 0, F.concat(acc["runs"], F.array(acc["cur"]))).otherwise(acc["runs"])
        return F.when(flag, _run_state(acc["runs"], acc["cur"] + 1)).otherwise(_run_state(closed, F.lit(0)))

    def finish(acc):
        runs = F.when(acc["cur"] > 0, F.concat(acc["runs"], F.array(acc["cur"]))).otherwise(acc["runs"])
        return F.when(F.size(runs) == 0, F.array(F.lit(0))).otherwise(runs)

    return F.aggregate(flags, zero, step, finish)


def longest_run(flags: Column) -> Column:
    """Length of the longest run of true flags (0 if none); NULL counts as false."""
    zero = F.struct(F.lit(0).alias("cur"), F.lit(0).alias("best"))

    def step(acc, flag):
        cur = F.when(flag, acc["cur"] + 1).otherwise(F.lit(0))
        return F.struct(cur.alias("cur"), F.greatest(acc["best"], cur).alias("best"))

    return F.aggregate(flags, zero, step, lambda acc: acc["best"])


def run_bounds(flags: Column, n: int) -> Column:
    """struct(s, e): start and end indices (0-based) of the runs of true flags, in order."""
    idx = F.sequence(F.lit(0), F.lit(n - 1))

    def bounds(f):
        def on(i):
            return F.coalesce(F.get(f, i), F.lit(False))

        starts = F.filter(idx, lambda i: on(i) & ((i == 0) | ~on(i - 1)))
        ends = F.filter(idx, lambda i: on(i) & ((i == n - 1) | ~on(i + 1)))
        return F.struct(starts.alias("s"), ends.alias("e"))

    return let(flags, bounds)
