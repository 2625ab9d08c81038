"""Standard normal quantile function (inverse CDF), using algorithm AS 241 (Wichura, 1988)."""

from functools import reduce

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import with_columns, case_when, literal

# Published coefficients of the rational approximations for the central, tail and far-tail regions,
# as (numerator, denominator) pairs with the highest power first.
_CENTRAL_COEFFICIENTS = (
    (2.5090809287301226727e3, 5.2264952788528545610e3),
    (3.3430575583588128105e4, 2.8729085735721942674e4),
    (6.7265770927008700853e4, 3.9307895800092710610e4),
    (4.5921953931549871457e4, 2.1213794301586595867e4),
    (1.3731693765509461125e4, 5.3941960214247511077e3),
    (1.9715909503065514427e3, 6.8718700749205790830e2),
    (1.3314166789178437745e2, 4.2313330701600911252e1),
    (3.3871328727963666080, 1.0),
)
_TAIL_COEFFICIENTS = (
    (7.74545014278341407640e-4, 1.05075007164441684324e-9),
    (2.27238449892691845833e-2, 5.47593808499534494600e-4),
    (2.41780725177450611770e-1, 1.51986665636164571966e-2),
    (1.27045825245236838258, 1.48103976427480074590e-1),
    (3.64784832476320460504, 6.89767334985100004550e-1),
    (5.76949722146069140550, 1.67638483018380384940),
    (4.63033784615654529590, 2.05319162663775882187),
    (1.42343711074968357734, 1.0),
)
_FAR_TAIL_COEFFICIENTS = (
    (2.01033439929228813265e-7, 2.04426310338993978564e-15),
    (2.71155556874348757815e-5, 1.42151175831644588870e-7),
    (1.24266094738807843860e-3, 1.84631831751005468180e-5),
    (2.65321895265761230930e-2, 7.86869131145613259100e-4),
    (2.96560571828504891230e-1, 1.48753612908506148525e-2),
    (1.78482653991729133580, 1.36929880922735805310e-1),
    (5.46378491116411436990, 5.99832206555887937690e-1),
    (6.65790464350110377720, 1.0),
)


def _evaluate_rational(coefficients: tuple[tuple[float, float], ...], x: str) -> str:
    numerator, denominator = (
        reduce(
            lambda acc, coefficient: f"({acc} * ({x}) + {coefficient})",
            map(literal, polynomial),
        )
        for polynomial in zip(*coefficients)
    )
    return f"{numerator} / {denominator}"


def with_normal_quantile(df: DataFrame, name: str, probability: str) -> DataFrame:
    """Add a column `name` with the standard normal quantile of `probability`."""
    df = with_columns(df, _p=probability)
    df = with_columns(df, _offset="_p - 0.5", _depth="sqrt(-ln(least(_p, 1 - _p)))")
    region_branches = {
        "abs(_offset) <= 0.425": f"_offset * {_evaluate_rational(_CENTRAL_COEFFICIENTS, '0.180625 - _offset * _offset')}",
        "_depth <= 5": f"sign(_offset) * {_evaluate_rational(_TAIL_COEFFICIENTS, '_depth - 1.6')}",
    }
    quantile = case_when(
        region_branches,
        f"sign(_offset) * {_evaluate_rational(_FAR_TAIL_COEFFICIENTS, '_depth - 5')}",
    )
    return with_columns(df, **{name: quantile}).drop("_p", "_offset", "_depth")
