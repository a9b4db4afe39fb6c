"""Temperature forecasting per city: damped Holt-Winters and a trend-plus-season model.

Series are shuffled by city once; each city's series is bounded by the
calendar: at most one value per month or day of the record.  With given
parameters the recursion is a SQL ``aggregate`` over the months.  Fitting
takes one Arrow-batched pandas call per city in ``applyInPandas``, with NumPy
loops over at most a few hundred steps, vectorised across candidate
parameters.  Forecast horizons, summaries and plausibility
checks are Spark expressions over the components.
"""

from __future__ import annotations

import math
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


from stormledger.functions.calendar import DAYS_PER_YEAR, span_years
from stormledger.operators.lineage import checkpointed


PERIOD = 12
HORIZON = 24
# Smoothing parameters of the fixed-parameter forecasts.
FIXED_PARAMS = {"alpha": 0.3, "beta": 0.05, "gamma": 0.2, "phi": 0.98}
# Bounds of the damping parameter searched when fitting.
PHI_RANGE = (0.8, 0.995)
# A forecast further than this outside the historical monthly range is implausible (°C).
PLAUSIBLE_MARGIN = 2.0

COMPONENT_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("t", T.IntegerType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("fitted", T.DoubleType()),
    T.StructField("level", T.DoubleType()),
    T.StructField("trend", T.DoubleType()),
    T.StructField("season", T.DoubleType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("phi", T.DoubleType()),
])


def initial_state(y: np.ndarray, m: int = PERIOD):
    """Level, trend and seasons from the first two seasons; None when they are incomplete."""
    if len(y) < 2 * m or np.isnan(y[:2 * m]).any():
        return None
    l0 = y[:m].mean()
    b0 = (y[m:2 * m].mean() - l0) / m
    return l0, b0, y[:m] - l0


def run_recursion(y: np.ndarray, alpha, beta, gamma, phi, l0, b0, s0, m: int = PERIOD):
    """Damped additive Holt-Winters over ``y`` (NaN months take their fitted value).

    Parameters may be NumPy arrays of equal length, one candidate each; the
    result then has one row per candidate.  Returns fitted, level, trend and
    season per step and the summed squared one-step error.
    """
    if all(np.ndim(v) == 0 for v in (alpha, beta, gamma, phi)):
        return _run_scalar(y, float(alpha), float(beta), float(gamma), float(phi), l0, b0, s0, m)
    alpha, beta, gamma, phi = (np.atleast_1d(np.asarray(v, dtype=float)) for v in (alpha, beta, gamma, phi))
    k, n = len(alpha), len(y)
    level = np.full(k, l0, dtype=float)
    trend = np.full(k, b0, dtype=float)
    seasons = np.tile(np.asarray(s0, dtype=float), (k, 1))
    out = np.empty((4, k, n))
    sse = np.zeros(k)
    for t in range(n):
        s_prev = seasons[:, t % m]
        damped = level + phi * trend
        fitted = damped + s_prev
        if np.isnan(y[t]):
            obs = fitted
        else:
            obs = np.full(k, y[t])
            sse += (obs - fitted) ** 2
        new_level = alpha * (obs - s_prev) + (1 - alpha) * damped
        new_trend = beta * (new_level - level) + (1 - beta) * phi * trend
        new_season = gamma * (obs - damped) + (1 - gamma) * s_prev
        seasons[:, t % m] = new_season
        level, trend = new_level, new_trend
        out[0, :, t], out[1, :, t], out[2, :, t], out[3, :, t] = fitted, level, trend, new_season
    return out, sse


def _run_scalar(y, alpha, beta, gamma, phi, l0, b0, s0, m):
    """The recursion for one parameter set on plain floats (NumPy is slower per scalar step)."""
    level, trend = float(l0), float(b0)
    seasons = [float(v) for v in s0]
    fitted_out, level_out, trend_out, season_out = [], [], [], []
    sse = 0.0
    for t, obs in enumerate(y.tolist()):
        s_prev = seasons[t % m]
        damped = level + phi * trend
        fitted = damped + s_prev
        if obs != obs:  # a missing month takes its fitted value
            obs = fitted
        else:
            sse += (obs - fitted) ** 2
        new_level = alpha * (obs - s_prev) + (1 - alpha) * damped
        trend = beta * (new_level - level) + (1 - beta) * phi * trend
        seasons[t % m] = gamma * (obs - damped) + (1 - gamma) * s_prev
        level = new_level
        fitted_out.append(fitted)
        level_out.append(level)
        trend_out.append(trend)
        season_out.append(seasons[t % m])
    out = np.array([fitted_out, level_out, trend_out, season_out], dtype=float).reshape(4, 1, len(y))
    return out, np.array([sse])


def squared_errors(y: np.ndarray, alpha, beta, gamma, phi, l0, b0, s0, m: int = PERIOD) -> np.ndarray:
    """The summed squared one-step error of :func:`run_recursion` for each candidate, without its steps.

    A search reads nothing else, so one row of numbers by season is kept and
    every step works in place.
    """
    k = len(alpha)
    level, trend, sse = np.full(k, l0, dtype=float), np.full(k, b0, dtype=float), np.zeros(k)
    seasons = np.repeat(np.asarray(s0, dtype=float)[:, None], k, axis=1)
    keep_level, keep_trend, keep_season = 1 - alpha, (1 - beta) * phi, 1 - gamma
    damped, error, new_level, spare = (np.empty(k) for _ in range(4))
    for t, seen in enumerate(y.tolist()):
        season = seasons[t % m]
        np.multiply(phi, trend, out=damped)
        damped += level
        np.add(damped, season, out=error)
        obs = seen
        if seen != seen:  # a missing month takes its fitted value
            obs = error.copy()
        else:
            np.subtract(obs, error, out=error)
            error *= error
            sse += error
        np.subtract(obs, season, out=new_level)
        new_level *= alpha
        np.multiply(keep_level, damped, out=spare)
        new_level += spare
        np.subtract(new_level, level, out=level)
        level *= beta
        trend *= keep_trend
        trend += level
        np.subtract(obs, damped, out=damped)
        damped *= gamma
        season *= keep_season
        season += damped
        level, new_level = new_level, level
    return sse


def _grid(center=None, width=None):
    """Candidate (α, β, γ, φ) with 0 ≤ β ≤ α ≤ 1, 0 ≤ γ ≤ 1 − α and φ in its range."""
    if center is None:
        alphas = np.linspace(0.02, 0.98, 17)
        fracs = np.array([0.0, 0.05, 0.15, 0.3, 0.5, 0.75, 1.0])
        phis = np.linspace(PHI_RANGE[0], PHI_RANGE[1], 6)
        a, fb, fg, p = np.meshgrid(alphas, fracs, fracs, phis, indexing="ij")
        a, fb, fg, p = a.ravel(), fb.ravel(), fg.ravel(), p.ravel()
        return a, fb * a, fg * (1 - a), p
    steps = np.linspace(-1, 1, 5)
    a, b, g, p = np.meshgrid(*[c + w * steps for c, w in zip(center, width)], indexing="ij")
    a, b, g, p = (np.clip(v.ravel(), lo, hi) for v, lo, hi in
                  zip((a, b, g, p), (0, 0, 0, PHI_RANGE[0]), (1, 1, 1, PHI_RANGE[1])))
    b = np.minimum(b, a)
    g = np.minimum(g, 1 - a)
    return a, b, g, p


def fit_parameters(y: np.ndarray, m: int = PERIOD):
    """Least-squares (α, β, γ, φ) by a coarse grid refined twice around the best candidate."""
    init = initial_state(y, m)
    if init is None:
        return None
    cands = _grid()
    width = np.array([0.06, 0.06, 0.06, 0.04])
    best = None
    for _ in range(3):
        sse = squared_errors(y, *cands, *init, m)
        i = int(np.nanargmin(sse))
        best = tuple(float(c[i]) for c in cands)
        cands = _grid(best, width)
        width = width / 3
    return best


def _components_frame(city, months, y, params, init, m=PERIOD) -> pd.DataFrame:
    out, _ = run_recursion(y, *params, *init, m)
    n = len(y)
    return pd.DataFrame({
        "city": [city] * n, "month": months, "t": np.arange(1, n + 1, dtype="int32"), "y": y,
        "fitted": out[0, 0], "level": out[1, 0], "trend": out[2, 0], "season": out[3, 0],
        "alpha": params[0], "beta": params[1], "gamma": params[2], "phi": params[3]})


def _empty_components() -> pd.DataFrame:
    return pd.DataFrame({f.name: pd.Series(dtype="object") for f in COMPONENT_SCHEMA.fields})


def _fixed_components(monthly: DataFrame, params: dict, m: int = PERIOD) -> DataFrame:
    """The recursion with given parameters, as one SQL ``aggregate`` over each city's months."""
    a, b, g, p = (float(params[k]) for k in ("alpha", "beta", "gamma", "phi"))
    damped, season = f"(s.level + {p}D * s.trend)", "s.seasons[0]"
    seen = f"coalesce(x.y, {damped} + {season})"  # a missing month takes its fitted value
    level = f"({a}D * ({seen} - {season}) + {1 - a}D * {damped})"
    trend = f"({b}D * ({level} - s.level) + {1 - b}D * {p}D * s.trend)"
    turned = f"({g}D * ({seen} - {damped}) + {1 - g}D * {season})"
    steps = f"""aggregate(series,
        named_struct('level', _l0, 'trend', _b0, 'seasons', transform(slice(series, 1, {m}), x -> x.y - _l0),
                     'steps', cast(array() as array<struct<fitted:double,level:double,trend:double,season:double>>)),
        (s, x) -> named_struct('level', {level}, 'trend', {trend}, 'seasons', concat(slice(s.seasons, 2, {m - 1}), array({turned})),
                               'steps', concat(s.steps, array(named_struct(
                                   'fitted', {damped} + {season}, 'level', {level}, 'trend', {trend}, 'season', {turned})))),
        s -> s.steps)"""

    def season_mean(first: int) -> str:
        return f"aggregate(slice(series, {first}, {m}), 0D, (s, x) -> s + x.y) / {m}"

    value = F.expr("nullif(cast(mean_temp as double), double('NaN'))").alias("y")
    series = (monthly.groupBy("city").agg(F.array_sort(F.collect_list(F.struct("month", value))).alias("series"))
              .where(f"size(series) >= {2 * m} and forall(slice(series, 1, {2 * m}), x -> x.y is not null)")
              .withColumn("_l0", F.expr(season_mean(1)))
              .withColumn("_b0", F.expr(f"({season_mean(m + 1)} - _l0) / {m}"))
              .withColumn("steps", F.expr(steps)))
    return (series.select("city", F.posexplode(F.arrays_zip("series", "steps")).alias("_pos", "_at"))
            .select("city", "_at.series.month", (F.col("_pos") + 1).alias("t"), "_at.series.y", "_at.steps.*",
                    *[F.lit(v).alias(k) for k, v in (("alpha", a), ("beta", b), ("gamma", g), ("phi", p))]))


def ets_components(monthly: DataFrame, params: dict | None = None) -> DataFrame:
    """Level, trend, season and one-step fitted value per city-month.

    With ``params`` (α, β, γ, φ) every city uses them; without, each city's
    parameters are fitted by least squares.  Cities lacking two complete
    first seasons are left out.
    """
    if params is not None:
        return _fixed_components(monthly, params)

    def per_city(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        y = pdf["mean_temp"].astype(float).to_numpy()
        init = initial_state(y)
        if init is None:
            return _empty_components()
        return _components_frame(pdf["city"].iloc[0], pdf["month"].to_numpy(), y, fit_parameters(y), init)

    return (monthly.select("city", "month", "mean_temp")
            .groupBy("city").applyInPandas(per_city, COMPONENT_SCHEMA))


def ets_forecast(components: DataFrame, horizon: int = HORIZON, m: int = PERIOD) -> DataFrame:
    """Monthly forecasts ``l[T] + (φ + … + φ^h)·b[T] + s[T − m + 1 + (h − 1) mod m]``."""
    last = Window.partitionBy("city")
    comp = components.withColumn("_T", F.max("t").over(last))
    final = comp.where(F.col("t") == F.col("_T")).select(
        "city", F.col("month").alias("_last_month"), F.col("level").alias("_lT"), F.col("trend").alias("_bT"),
        "phi", "_T")
    seasons = comp.where(F.col("t") > F.col("_T") - m).select(
        "city", (F.col("t") - (F.col("_T") - m + 1)).alias("_slot"), F.col("season").alias("_s"))
    h = F.col("horizon")
    phi = F.col("phi")
    damped = F.when(phi == 1.0, h.cast("double")).otherwise(phi * (F.lit(1.0) - F.pow(phi, h)) / (F.lit(1.0) - phi))
    steps = (final.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
             .withColumn("_slot", (h - 1) % m))
    return (steps.join(seasons, ["city", "_slot"])
            .select("city", F.add_months(F.col("_last_month"), h).alias("month"), h.cast("int").alias("horizon"),
                    (F.col("_lT") + damped * F.col("_bT") + F.col("_s")).alias("forecast")))


def forecast_table(components: DataFrame, forecast: DataFrame, margin: float = PLAUSIBLE_MARGIN) -> DataFrame:
    """Per city: yearly forecast means, warming trend per decade, parameters and plausibility.

    The trend is the change of level from the first to the last month over
    the span in years of 365.25 days, times ten.  A forecast outside the
    observed monthly range by more than ``margin``, or missing, makes the
    fit implausible.
    """
    ends = (components.groupBy("city")
            .agg(F.min_by("level", "t").alias("_l1"), F.max_by("level", "t").alias("_lT"),
                 F.min("month").alias("_m1"), F.max("month").alias("_mT"),
                 F.min("y").alias("_lo"), F.max("y").alias("_hi"),
                 F.first("alpha").alias("alpha_level"), F.first("beta").alias("beta_trend"),
                 F.first("gamma").alias("gamma_seasonal"), F.first("phi").alias("phi_damping")))
    fc = forecast.withColumn("_f", F.when(~F.isnan("forecast"), F.col("forecast")))
    years = (fc.groupBy("city")
             .agg(F.avg(F.when(F.col("horizon") <= 12, F.col("forecast"))).alias("avg_temp_forecast_year1"),
                  F.avg(F.when(F.col("horizon") > 12, F.col("forecast"))).alias("avg_temp_forecast_year2"),
                  F.min("_f").alias("_fmin"), F.max("_f").alias("_fmax"),
                  F.count_if(F.col("_f").isNull()).alias("_missing")))
    trend = (F.col("_lT") - F.col("_l1")) / span_years(F.col("_m1"), F.col("_mT")) * F.lit(10.0)
    plausible = ((F.col("_missing") == 0) & (F.col("_fmin") >= F.col("_lo") - margin)
                 & (F.col("_fmax") <= F.col("_hi") + margin))
    return (ends.join(years, "city")
            .select("city", "avg_temp_forecast_year1", "avg_temp_forecast_year2",
                    trend.alias("warming_trend_c_per_decade"), "alpha_level", "beta_trend", "gamma_seasonal",
                    "phi_damping", F.coalesce(plausible, F.lit(False)).alias("is_plausible")))


def yearly_fit_report(current: DataFrame, components: DataFrame, forecast: DataFrame) -> DataFrame:
    """Actual, fitted and forecast yearly means per city, for cities with components."""
    fitted_cities = components.select("city").distinct()
    actual = (current.join(fitted_cities, "city", "left_semi")
              .groupBy("city", F.year("date").alias("year"))
              .agg(F.avg("temperature_2m_mean").alias("actual_mean")))
    fitted = components.groupBy("city", F.year("month").alias("year")).agg(F.avg("fitted").alias("fitted_mean"))
    ahead = forecast.groupBy("city", F.year("month").alias("year")).agg(F.avg("forecast").alias("forecast_mean"))
    return (actual.join(fitted, ["city", "year"], "full").join(ahead, ["city", "year"], "full")
            .select("city", F.col("year").cast("int").alias("year"), "actual_mean", "fitted_mean", "forecast_mean"))


def history_with_forecast(yearly: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Yearly history followed by the two forecast years.

    The last observed year carries both its actual value and, as the start
    of the forecast line, the same value as forecast; a city without a
    forecast has its history alone.
    """
    last = Window.partitionBy("city")
    hist = yearly.select("city", "year", F.col("mean_temp").alias("actual_temp")) \
        .withColumn("_last", F.max("year").over(last))
    fc = forecasts.select("city", "avg_temp_forecast_year1", "avg_temp_forecast_year2")
    ends = (F.col("year") == F.col("_last")) & F.col("avg_temp_forecast_year1").isNotNull()

    def line(year, actual, forecast):
        return F.struct(year.alias("year"), actual.alias("actual_temp"), forecast.alias("forecast_temp"))

    year, actual, nothing = F.col("year"), F.col("actual_temp"), F.lit(None).cast("double")
    ahead = [line(year + k, nothing, F.col(f"avg_temp_forecast_year{k}")) for k in (1, 2)]
    return hist.join(fc, "city", "left").select("city", F.inline(
        F.when(ends, F.array(line(year, actual, actual), *ahead)).otherwise(F.array(line(year, actual, nothing)))))


def forecast_plausibility(monthly: DataFrame, yearly: DataFrame, forecast: DataFrame, table: DataFrame,
                          margin: float = PLAUSIBLE_MARGIN) -> DataFrame:
    """Each city's forecast range beside its observed range, by month and by calendar year."""
    value = F.when(~F.isnan("forecast"), F.col("forecast"))
    ahead = forecast.select("city", "month", value.alias("_f"))
    by_year = ahead.groupBy("city", F.year("month")).agg(F.when(F.count_if(F.col("_f").isNull()) == 0, F.avg("_f")).alias("_f"))

    def grain(name: str, seen: DataFrame, coming: DataFrame) -> DataFrame:
        seen = seen.groupBy("city").agg(F.min("mean_temp").alias("hist_min"), F.max("mean_temp").alias("hist_max"))
        coming = coming.groupBy("city").agg(F.min("_f").alias("forecast_min"), F.max("_f").alias("forecast_max"),
                                            F.count_if(F.col("_f").isNull()).alias("_missing"))
        near = ((F.col("_missing") == 0) & (F.col("forecast_min") >= F.col("hist_min") - margin)
                & (F.col("forecast_max") <= F.col("hist_max") + margin))
        return seen.join(coming, "city").select("city", F.lit(name).alias("grain"), "hist_min", "hist_max", "forecast_min",
                                                "forecast_max", F.coalesce(near, F.lit(False)).alias("is_plausible"))

    both = grain("month", monthly, ahead).unionByName(grain("year", yearly, by_year))
    return both.join(table.select("city", "warming_trend_c_per_decade"), "city")


def unfitted_cities(monthly: DataFrame) -> DataFrame:
    """Cities whose monthly series cannot be fitted, with its length, the months missing in it and the reason.

    A fit needs two complete seasons at the start.  The reason is the first that
    applies: no temperature at all, a series shorter than two seasons, or a month
    missing among the first two seasons.
    """
    early = F.row_number().over(Window.partitionBy("city").orderBy("month")) <= 2 * PERIOD
    missing = F.col("mean_temp").isNull()
    counts = monthly.withColumn("_early", early).groupBy("city").agg(
        F.count(F.lit(1)).alias("n_months"), F.count_if(missing).alias("n_missing"), F.count_if(missing & F.col("_early")).alias("_gaps"))
    reason = (F.when(F.col("n_missing") == F.col("n_months"), "no_data").when(F.col("n_months") < 2 * PERIOD, "short_history")
              .when(F.col("_gaps") > 0, "early_gap"))
    return counts.select("city", "n_months", "n_missing", reason.alias("reason")).where("reason is not null")


def backtest(monthly: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Errors of the forecasts of each city's last ``horizon`` months, made from the months before them.

    The baseline predicts a month by the mean of the same calendar month in
    the years before.  Cities whose earlier months cannot be fitted are left out.
    """
    cut = F.add_months(F.max("month").over(Window.partitionBy("city")), -horizon)
    parts = monthly.select("city", "month", "mean_temp", (F.col("month") > cut).alias("_held"))
    known, held = parts.where(~F.col("_held")), parts.where("_held")
    normal = known.groupBy("city", F.month("month").alias("_m")).agg(F.avg("mean_temp").alias("_normal"))
    ahead = ets_forecast(checkpointed(ets_components(known)), horizon).select("city", "month", "forecast")
    pairs = (ahead.join(held, ["city", "month"]).withColumn("_m", F.month("month")).join(normal, ["city", "_m"], "left"))
    return pairs.groupBy("city").agg(F.count("mean_temp").alias("n_months"),
                                     F.avg(F.abs(F.col("forecast") - F.col("mean_temp"))).alias("mae_forecast"),
                                     F.avg(F.abs(F.col("_normal") - F.col("mean_temp"))).alias("mae_baseline"))


# Trend-plus-season model: change points over the first 80 % of history and
# yearly Fourier terms, with a ridge penalty on every term but the mean.
# A trend cannot be told from a season in less than two years, nor can the
# finer season terms in less than one, so short histories get fewer terms.
CHANGEPOINTS_PER_YEAR = 2.5
MOST_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
FOURIER_ORDER = 10
SLOPE_PENALTY = 10.0
SEASON_PENALTY = 5.0
FORECAST_DAYS = 730

SEASONAL_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("trend", T.DoubleType()),
    T.StructField("is_forecast", T.BooleanType()),
])


def _design(days: np.ndarray, t: np.ndarray, cps: np.ndarray, order: int) -> np.ndarray:
    hinge = np.maximum(t[:, None] - cps[None, :], 0.0)
    ang = 2 * math.pi * days[:, None] * np.arange(1, order + 1)[None, :] / DAYS_PER_YEAR
    return np.hstack([t[:, None], hinge, np.sin(ang), np.cos(ang)])


def fit_seasonal_trend(days: np.ndarray, y: np.ndarray, horizon: int = FORECAST_DAYS):
    """Fit on ``(days, y)`` and return (all days, yhat, trend) for history plus ``horizon`` days."""
    start, end = days.min(), days.max()
    years = float(end - start) / DAYS_PER_YEAR
    has_trend = years >= 2
    order = FOURIER_ORDER if has_trend else 3 if years >= 1 else 1
    n_cp = min(MOST_CHANGEPOINTS, int(CHANGEPOINTS_PER_YEAR * years)) if has_trend else 0
    t = (days - start) / DAYS_PER_YEAR
    cps = np.quantile(t, np.linspace(0, CHANGEPOINT_RANGE, n_cp + 1)[1:]) if n_cp else np.empty(0)
    x = _design(days, t, cps, order)
    n_trend = 1 + len(cps)
    if not has_trend:
        x[:, 0] = 0.0
    mean, spread = float(y.mean()), max(float(y.std()), 1e-9)
    penalty = np.full(x.shape[1], SEASON_PENALTY)
    penalty[:n_trend] = SLOPE_PENALTY
    # The mean is a column of its own, free of any penalty.
    a = np.vstack([np.hstack([np.ones((len(t), 1)), x]), np.hstack([np.zeros((len(penalty), 1)), np.diag(np.sqrt(penalty))])])
    b = np.concatenate([(y - mean) / spread, np.zeros(len(penalty))])
    level, *coef = np.linalg.lstsq(a, b, rcond=None)[0]
    coef = np.array(coef)
    all_days = np.arange(start, end + horizon + 1)
    x_all = _design(all_days.astype(float), (all_days - start) / DAYS_PER_YEAR, cps, order)
    trend = level + x_all[:, :n_trend] @ coef[:n_trend]
    season = x_all[:, n_trend:] @ coef[n_trend:]
    return all_days, mean + (trend + season) * spread, mean + trend * spread


def seasonal_trend_forecast(current: DataFrame, value: str = "temperature_2m_mean",
                            horizon: int = FORECAST_DAYS) -> DataFrame:
    """Per city and day: observed value, fitted or forecast ``yhat`` and the trend,
    for the whole history and ``horizon`` days beyond it."""
    epoch = np.datetime64("1970-01-01", "D")

    def per_city(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=[value])
        if len(pdf) < 2:
            return pd.DataFrame({f.name: pd.Series(dtype="object") for f in SEASONAL_SCHEMA.fields})
        days = (pd.to_datetime(pdf["date"]).to_numpy().astype("datetime64[D]") - epoch).astype("int64")
        y = pdf[value].astype(float).to_numpy()
        all_days, yhat, trend = fit_seasonal_trend(days.astype(float), y, horizon)
        observed = pd.Series(y, index=days)
        last = days.max()
        return pd.DataFrame({
            "city": pdf["city"].iloc[0],
            "date": (epoch + all_days.astype("int64")).astype("datetime64[D]"),
            "y": observed.reindex(all_days).to_numpy(),
            "yhat": yhat, "trend": trend, "is_forecast": all_days > last})

    return current.select("city", "date", value).groupBy("city").applyInPandas(per_city, SEASONAL_SCHEMA)


def trend_change(model: DataFrame) -> DataFrame:
    """Per city and year: mean ``yhat``; per city: trend change from the first observed
    to the last forecast day, per decade, and that span in years.

    The yearly rows carry their first and last day, so the model runs once.
    """
    ends = F.struct("date", "trend")
    yearly = (model.groupBy("city", F.year("date").alias("year"))
              .agg(F.avg("yhat").alias("mean_yhat"), F.min(ends).alias("_first"), F.max(ends).alias("_last")))
    city = Window.partitionBy("city")
    first, last = F.min("_first").over(city), F.max("_last").over(city)
    span = span_years(F.col("_a.date"), F.col("_z.date"))
    return (yearly.withColumns({"_a": first, "_z": last})
            .select("city", "year", "mean_yhat",
                    ((F.col("_z.trend") - F.col("_a.trend")) / span * F.lit(10.0)).alias("trend_change_c_per_decade"),
                    span.alias("span_years")))
