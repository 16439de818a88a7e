"""Piecewise cubic interpolation of time series, implemented as Spark array expressions.

*Knots* are an ``array<struct<year, value>>`` with strictly increasing years. A *curve* is an array with one
*piece* per knot: ``struct<first, last, origin, c0, c1, c2, c3>`` represents the polynomial
``c0 + c1 t + c2 t^2 + c3 t^3`` in ``t = year - origin`` over the years ``first`` to ``last``. Every piece
starts at its knot, so reported values are reproduced exactly. The last piece covers only the last knot
and holds the cubic used to extrapolate beyond it.

The formulas are written in SQL, which reads better than nested Python lambdas and is parsed in one call
to the JVM. Arguments are therefore column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

METHODS = ("natural", "not_a_knot", "monotone", "linear")

# Secant slope to the next knot. The last knot uses the slope of the previous interval.
_SECANT_SLOPE_SQL = "coalesce(s.slope, get(spans, i - 1).slope, 0D)"


def fit_curve(knots: str, method: str = "natural", flat_zeros: bool = False) -> Column:
    """Fit an interpolating curve through ``knots``.

    ``natural`` is a cubic spline with zero second derivative at both endpoints. ``not_a_knot`` is a cubic spline
    whose first two and last two pieces each share one cubic (a parabola for three knots). ``monotone`` is less
    smooth but never overshoots the adjacent knots. ``linear`` is piecewise linear interpolation.
    With every method, two knots give a line and one gives a constant.

    With ``flat_zeros`` the curve is 0 between two consecutive zero knots, so spline oscillation does not
    produce values for a technology that does not exist yet.
    """
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; choose from {', '.join(METHODS)}")
    if method == "monotone":
        pieces = _monotone_pieces_sql()
    elif method == "linear":
        pieces = f"transform(spans, (s, i) -> {_knot_piece_sql(_SECANT_SLOPE_SQL, '0D', '0D')})"
    else:
        pieces = _let(
            "bends", _second_derivatives_sql(method), _spline_pieces_sql(flat_zeros)
        )
    return expr(_let("spans", _spans_sql(knots), pieces))


def evaluate_piece(piece: str, year: str) -> Column:
    """Evaluate a piece's polynomial at ``year``, extrapolating if the year is outside its range."""
    return expr(_polynomial_sql(piece, year))


def evaluate_curve(curve: str, year: int | str) -> Column:
    """Evaluate the curve at ``year``. Return null if the year is outside its range."""
    matching_pieces = f"filter({curve}, p -> {year} >= p.first AND {year} <= p.last)"
    return expr(
        f"get(transform({matching_pieces}, p -> {_polynomial_sql('p', str(year))}), 0)"
    )


def evaluate_yearly(curve: str) -> Column:
    """Evaluate the curve at every year in its range and return the values as an array."""
    piece_values = (
        f"transform(sequence(p.first, p.last), year -> {_polynomial_sql('p', 'year')})"
    )
    return expr(f"flatten(transform({curve}, p -> {piece_values}))")


def overlay_curve(curve: str, patch: str) -> Column:
    """Override ``curve`` with ``patch``, if present, where their years overlap. The year range is unchanged."""
    curve_first = f"{curve}[0].first"
    curve_last = f"element_at({curve}, -1).last"
    patch_first = f"{patch}[0].first"
    patch_last = f"element_at({patch}, -1).last"
    return expr(f"""
        IF(size({patch}) > 0 AND size({curve}) > 0,
           concat({_clip_sql(curve, curve_first, f"{patch_first} - 1")},
                  {_clip_sql(patch, curve_first, curve_last)},
                  {_clip_sql(curve, f"{patch_last} + 1", curve_last)}),
           {curve})""")


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` so it is evaluated once, however often ``body`` and its lambdas reference it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _piece_sql(first: str, last: str, origin: str, *coefficients: str) -> str:
    terms = ", ".join(f"{term} AS c{power}" for power, term in enumerate(coefficients))
    return f"struct({first} AS first, {last} AS last, {origin} AS origin, {terms})"


def _knot_piece_sql(*higher_order_coefficients: str) -> str:
    """Build SQL for the piece that starts at the knot of span ``s``."""
    return _piece_sql(
        "s.year",
        "s.year + coalesce(s.width, 1) - 1",
        "s.year",
        "s.value",
        *higher_order_coefficients,
    )


def _polynomial_sql(piece: str, year: str) -> str:
    t = f"({year} - {piece}.origin)"
    return f"{piece}.c0 + {t} * ({piece}.c1 + {t} * ({piece}.c2 + {t} * {piece}.c3))"


def _clip_sql(curve: str, first: str, last: str) -> str:
    clipped_piece = _piece_sql(
        f"greatest(p.first, {first})",
        f"least(p.last, {last})",
        "p.origin",
        "p.c0",
        "p.c1",
        "p.c2",
        "p.c3",
    )
    return f"filter(transform({curve}, p -> {clipped_piece}), p -> p.first <= p.last)"


def _spans_sql(knots: str) -> str:
    """Build SQL that adds the width and slope of the next interval to each knot. Both are null for the last knot."""
    return f"""
        zip_with({knots}, slice({knots}, 2, size({knots})), (here, next) -> struct(
            here.year AS year,
            here.value AS value,
            next.year - here.year AS width,
            (next.value - here.value) / (next.year - here.year) AS slope))"""


def _second_derivatives_sql(method: str) -> str:
    """Build SQL for the spline's second derivative at each knot in ``spans``."""
    solution = _solve_tridiagonal_sql(_spline_equations_sql(method), "size(spans)")
    if method == "natural":
        return solution
    # The second derivative is linear across the two outermost pieces at each end, so extrapolate the endpoints.
    with_endpoints = """
        transform(m, (bend, i) -> CASE
            WHEN size(m) < 3 THEN 0D
            WHEN size(m) = 3 THEN m[1]
            WHEN i = 0 THEN m[1] + (m[1] - m[2]) * spans[0].width / spans[1].width
            WHEN i = size(m) - 1
                THEN m[i - 1] + (m[i - 1] - m[i - 2]) * spans[i - 1].width / spans[i - 2].width
            ELSE bend END)"""
    return _let("m", solution, with_endpoints)


def _spline_equations_sql(method: str) -> str:
    """Build SQL for one equation per knot, enforcing a continuous first derivative at that knot.

    The endpoint equations set the second derivative to 0. For ``not_a_knot``, the actual endpoint second derivatives
    are substituted into the adjacent equations, which keeps the system tridiagonal, and are recovered after solving.
    """
    left_width = "double(spans[i - 1].width)"
    right_width = "double(s.width)"
    total_width = f"({left_width} + {right_width})"

    def build_equation(
        lower: str,
        diagonal: str,
        upper: str,
        rhs: str = "6 * (s.slope - spans[i - 1].slope)",
    ) -> str:
        return f"struct({lower} AS below, {diagonal} AS diagonal, {upper} AS above, {rhs} AS total)"

    cases = {"i = 0 OR s.width IS NULL": build_equation("0D", "1D", "0D", "0D")}
    if method == "not_a_knot":
        cases["size(spans) = 3"] = build_equation("0D", f"3 * {total_width}", "0D")
        cases["i = 1"] = build_equation(
            "0D",
            f"{total_width} * (2 + {left_width} / {right_width})",
            f"{right_width} - {left_width} * {left_width} / {right_width}",
        )
        cases["i = size(spans) - 2"] = build_equation(
            f"{left_width} - {right_width} * {right_width} / {left_width}",
            f"{total_width} * (2 + {right_width} / {left_width})",
            "0D",
        )
    return _map_spans_sql(
        cases, otherwise=build_equation(left_width, f"2 * {total_width}", right_width)
    )


def _solve_tridiagonal_sql(equations: str, size: str) -> str:
    """Build SQL for the Thomas algorithm as two folds. Each prepends, so back substitution runs in reverse order."""
    pivot = "(e.diagonal - e.below * done[0].ratio)"
    reduced_row = f"struct(e.above / {pivot} AS ratio, (e.total - e.below * done[0].rest) / {pivot} AS rest)"
    initial_value = "array(struct(0D AS ratio, 0D AS rest))"
    forward_sweep = f"aggregate({equations}, {initial_value}, (done, e) -> array_prepend(done, {reduced_row}))"
    back_substitution = f"aggregate({forward_sweep}, array(0D), (x, e) -> array_prepend(x, e.rest - e.ratio * x[0]))"
    return f"slice({back_substitution}, 2, {size})"


def _spline_pieces_sql(flat_zeros: bool) -> str:
    constant_piece = _knot_piece_sql("0D", "0D", "0D")
    extrapolation_piece = _knot_piece_sql(
        "spans[i - 1].slope + spans[i - 1].width * (bends[i - 1] + 2 * bends[i]) / 6",
        "bends[i] / 2",
        "(bends[i] - bends[i - 1]) / (6 * spans[i - 1].width)",
    )
    interpolation_piece = _knot_piece_sql(
        "s.slope - s.width * (2 * bends[i] + bends[i + 1]) / 6",
        "bends[i] / 2",
        "(bends[i + 1] - bends[i]) / (6 * s.width)",
    )
    cases = {"size(spans) = 1": constant_piece, "s.width IS NULL": extrapolation_piece}
    if flat_zeros:
        cases["s.value = 0 AND spans[i + 1].value = 0"] = constant_piece
    return _map_spans_sql(cases, otherwise=interpolation_piece)


def _monotone_pieces_sql() -> str:
    """Build SQL for cubic Hermite pieces whose tangents are weighted harmonic means of the adjacent secant slopes.

    The tangent is 0 at local extrema and next to flat intervals, following Fritsch and Butland (1984).
    """
    left_width = "spans[i - 1].width"
    right_width = "s.width"
    harmonic_mean = f"3 * ({left_width} + {right_width}) / (({left_width} + 2 * {right_width}) / spans[i - 1].slope + (2 * {left_width} + {right_width}) / s.slope)"
    tangents = _map_spans_sql(
        {
            "i = 0 OR s.width IS NULL": _SECANT_SLOPE_SQL,
            "spans[i - 1].slope * s.slope <= 0": "0D",
        },
        harmonic_mean,
    )
    interpolation_piece = _knot_piece_sql(
        "tangents[i]",
        "(3 * s.slope - 2 * tangents[i] - tangents[i + 1]) / s.width",
        "(tangents[i] + tangents[i + 1] - 2 * s.slope) / s.width / s.width",
    )
    return _let(
        "tangents",
        tangents,
        _map_spans_sql(
            {"s.width IS NULL": _knot_piece_sql(_SECANT_SLOPE_SQL, "0D", "0D")},
            interpolation_piece,
        ),
    )


def _map_spans_sql(cases: dict[str, str], otherwise: str) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases.items()
    )
    return f"transform(spans, (s, i) -> CASE {branches} ELSE {otherwise} END)"
