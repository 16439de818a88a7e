"""Short vectors of known length, held as ``array<double>``. Sums are unrolled so that they are compiled."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def euclidean_distance(left: str, right: str, size: int) -> Column:
    """The Euclidean distance between two vectors."""
    return expr(_distance_sql(left, right, size))


def distances_to_vectors(vector: str, others: str, size: int) -> Column:
    """The Euclidean distance from a vector to each vector in the array ``others``."""
    return expr(f"transform({others}, other -> {_distance_sql(vector, 'other', size)})")


def distances_to_points(vector: str, points: Sequence[Sequence[float]]) -> Column:
    """The Euclidean distance from a vector to each of a few constant points."""
    lengths = (
        _l2_norm_sql([f"{vector}[{i}] - {value!r}D" for i, value in enumerate(point)])
        for point in points
    )
    return expr(f"array({', '.join(lengths)})")


def build_vector(term: str, size: int) -> Column:
    """The vector of a SQL ``term`` in which ``{i}`` stands for the index."""
    return expr(f"array({', '.join(term.format(i=i) for i in range(size))})")


def sum_elements(term: str, size: int) -> Column:
    """The sum of a SQL ``term`` in which ``{i}`` stands for the index."""
    return expr(" + ".join(term.format(i=i) for i in range(size)))


def aggregate_elementwise(aggregate: str, vector: str, size: int) -> Column:
    """Aggregate vectors element by element, for example with ``avg`` to their mean."""
    return build_vector(f"{aggregate}({vector}[{{i}}])", size)


def _distance_sql(left: str, right: str, size: int) -> str:
    return _l2_norm_sql([f"{left}[{i}] - {right}[{i}]" for i in range(size)])


def _l2_norm_sql(elements: Sequence[str]) -> str:
    return f"sqrt({' + '.join(f'pow({element}, 2)' for element in elements)})"
