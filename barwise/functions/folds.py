"""Array folds for recurrences that window functions cannot express, such as exponential averages.

They use Spark's higher-order functions, so they need no Python worker and preserve the input
partitioning.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

StepFunction = Callable[[Column, Column], Column]


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return F.transform(F.array(value), func)[0]


@dataclass(frozen=True)
class Fold:
    """A left fold over ``values`` with initial state ``start`` and update function ``step``."""

    values: Column
    start: Column
    step: StepFunction

    def last(self) -> Column:
        """Return the final state."""
        return F.aggregate(self.values, self.start, self.step)

    def at(self, counts: Column) -> Column:
        """Return the state after each prefix length in ``counts``, in a single pass.

        ``counts`` must be a short array in ascending order.
        """
        offsets = F.slice(F.array_prepend(counts, 0), 1, F.size(counts))

        def split_into_chunks(values: Column) -> Column:
            return F.zip_with(
                offsets,
                counts,
                lambda start, end: F.slice(values, start + 1, end - start),
            )

        chunks = evaluate_once(self.values, split_into_chunks)
        return scan_array(
            chunks,
            self.start,
            lambda state, chunk: F.aggregate(chunk, state, self.step),
        )


def scan_array(values: Column, start: Column, step: StepFunction) -> Column:
    """Return the state after each element. Every step copies the array, so keep inputs short."""

    def append_state(states: Column, value: Column) -> Column:
        return F.concat(
            states,
            F.transform(F.slice(states, -1, 1), lambda state: step(state, value)),
        )

    return F.aggregate(
        values, F.array(start), append_state, lambda acc: F.slice(acc, 2, F.size(acc))
    )
