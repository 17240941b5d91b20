"""Statistical SQL expressions that return null, rather than NaN or an error, when undefined."""

from __future__ import annotations


def variance(value: str) -> str:
    """Build SQL for the sample variance. It is exactly 0, with no rounding error, if all values are equal."""
    return f"(var_samp({value}) * if(min({value}) = max({value}), 0, 1))"


def correlation(x: str, y: str) -> str:
    """Build SQL for Pearson's r over rows where both values are non-null; null if either is constant in them."""
    non_null_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    both_vary = " AND ".join(
        f"min({column}) {non_null_filter} < max({column}) {non_null_filter}"
        for column in (x, y)
    )
    r = f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    return f"CASE WHEN {both_vary} THEN if(abs({r}) > 1, sign({r}), {r}) END"


def student_p_value(t: str, df: str, alternative: str) -> str:
    """Build SQL for the p-value of a t statistic under the alternative 'less', 'greater' or 'two-sided'.

    The two-sided p-value is a regularized incomplete beta function, which Spark ships in Commons Math.
    """

    def regularized_beta(numerator: str, a: str, b: str) -> str:
        java_method = "'org.apache.commons.math3.special.Beta', 'regularizedBeta'"
        return f"double(java_method({java_method}, {numerator} / ({df} + {t} * {t}), {a}, {b}))"

    # The two forms are equivalent; each is numerically accurate on its own side of |t| = 1.
    two_sided_p = f"if(abs({t}) < 1, 1 - {regularized_beta(f'{t} * {t}', '0.5D', f'{df} / 2')}, {regularized_beta(df, f'{df} / 2', '0.5D')})"
    return f"""CASE WHEN {t} IS NULL OR {df} IS NULL THEN NULL
        WHEN {alternative} = 'two-sided' THEN {two_sided_p}
        WHEN ({alternative} = 'less') = ({t} < 0) THEN {two_sided_p} / 2
        ELSE 1 - {two_sided_p} / 2 END"""
