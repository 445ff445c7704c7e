"""DuckDB statements that restate the deterministic jobs over the input tables.

Each ``<JOB>_SQL`` constant computes what the job of that name returns.

Each statement reads tables registered as views under their names
(``news_articles``, ``price_bars``, ...) and states what the matching job
returns with different algorithms: window row numbers instead of hash
de-duplication, ``ASOF JOIN`` instead of spread-and-aggregate, integer
arithmetic instead of decimal rounding.  The tests compare both.
"""

from __future__ import annotations

from tonegap.operators.explain import MEDIUM_DEFAULT_TEXT, PROMPT_TEMPLATE

START = "DATE '2023-01-02'"
END = "DATE '2024-12-31'"
DECIMAL_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def _num(expr: str, dtype: str = "DOUBLE") -> str:
    """Stripped decimal text as a number, NULL otherwise."""
    s = _strip(expr)
    return f"(CASE WHEN regexp_full_match({s}, {DECIMAL_RE}) THEN TRY_CAST({s} AS {dtype}) END)"


def _r2(expr: str, places: int = 2) -> str:
    f = 10**places
    return f"(round_even(CAST({expr} AS DOUBLE) * {f}, 0) / {f} + 0.0)"


def _cents(total: str, count: str) -> str:
    """Exact mean of a DECIMAL(38,12) total over a count, clamped to [-10, 10], half-even to cents."""
    n = f"CAST(({total}) * 1000000000000 AS HUGEINT)"
    d = f"(CAST({count} AS HUGEINT) * 10000000000)"
    q = f"(abs({n}) // {d})"
    r = f"(abs({n}) - {q} * {d})"
    rounded = f"({q} + CASE WHEN 2 * {r} > {d} THEN 1 WHEN 2 * {r} = {d} THEN {q} % 2 ELSE 0 END)"
    return (
        f"(CASE WHEN coalesce({count}, 0) = 0 THEN 0.0 "
        f"WHEN {n} > 1000 * {d} THEN 10.0 WHEN {n} < -1000 * {d} THEN -10.0 "
        f"ELSE CAST(sign({n}) * {rounded} AS DOUBLE) / 100.0 + 0.0 END)"
    )


def _econ_backfill(col: str) -> str:
    pats = ["%ECON_%", "%FINANCE%", "%STOCK%", "%MARKET%"]
    return "coalesce(" + " OR ".join(f"{col} LIKE '{p}'" for p in pats) + ", false)"


def _econ_live(col: str) -> str:
    words = ["ECON", "FINANCE", "STOCK", "MARKET", "TAX", "WB_", "GENERAL_BUSINESS", "WORLDBANK"]
    return f"coalesce(length({col}) > 0 AND (" + " OR ".join(f"contains({col}, '{w}')" for w in words) + "), false)"


def _utc(ts: str) -> str:
    return f"timezone('UTC', {ts})"


ARTICLES = "arts AS (SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY record_id) = 1)"

DAY_OF_GKG = "CAST(try_strptime(substr(CAST(gkg_date AS VARCHAR), 1, 8), '%Y%m%d') AS DATE)"

DAILY = f"""{ARTICLES},
econ AS (
  SELECT record_id, series_id, {DAY_OF_GKG} AS day,
         {_num("split_part(v2tone, ',', 1)", "DECIMAL(38,12)")} AS tone
  FROM arts WHERE {_econ_backfill("themes")}
),
daily_raw AS (
  SELECT series_id, day, count(*) AS article_count, count(tone) AS parsed_count, sum(tone) AS total
  FROM econ GROUP BY series_id, day
),
daily AS (
  SELECT series_id, day, {_cents("total", "parsed_count")} AS sentiment,
         CAST(article_count AS BIGINT) AS article_count, CAST(parsed_count AS BIGINT) AS parsed_count
  FROM daily_raw
)"""

DISTRIBUTION = f"""{DAILY},
nz AS (
  SELECT series_id, sentiment,
         row_number() OVER (PARTITION BY series_id ORDER BY sentiment) - 1 AS pos,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM daily WHERE sentiment <> 0.0
),
dist AS (
  SELECT series_id, CAST(count(*) AS BIGINT) AS n,
         CAST(sum(CAST(sentiment AS DECIMAL(26,12))) AS DOUBLE) / count(*) AS mean_sentiment,
         stddev_samp(sentiment) AS std_sentiment, min(sentiment) AS min_sentiment, max(sentiment) AS max_sentiment,
         max(CASE WHEN pos = n // 10 THEN sentiment END) AS p10,
         max(CASE WHEN pos = (n * 9) // 10 THEN sentiment END) AS p90
  FROM nz GROUP BY series_id
)"""

THRESHOLDS = f"""{DISTRIBUTION},
thr AS (
  SELECT i.series_id,
         CASE WHEN coalesce(d.n >= 10, false) THEN {_r2("greatest(d.p90, -0.15)")} ELSE 0.0 END AS sentiment_high,
         CASE WHEN coalesce(d.n >= 10, false) THEN {_r2("least(d.p10, -0.45)")} ELSE -0.5 END AS sentiment_low,
         coalesce(d.n >= 10, false) AS calibrated
  FROM (SELECT DISTINCT series_id FROM instruments) i LEFT JOIN dist d USING (series_id)
)"""

CALENDAR = f"""cal AS (
  SELECT i.series_id, CAST(g.d AS DATE) AS day
  FROM (SELECT DISTINCT series_id FROM instruments) i,
       generate_series(CAST({START} AS TIMESTAMP), CAST({END} AS TIMESTAMP), INTERVAL 1 DAY) g(d)
  WHERE isodow(CAST(g.d AS DATE)) <= 5
)"""

BARS = f"""bars AS (
  SELECT series_id, bar_date, open, high, low, close, volume FROM price_bars
  WHERE bar_date BETWEEN {START} - INTERVAL 10 DAY AND {END} AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series_id, bar_date
          ORDER BY loaded_at DESC, close DESC, open DESC, high DESC, low DESC, volume DESC NULLS LAST) = 1
)"""

VOL = f"""vol AS (
  SELECT series_id, obs_date, vix FROM (
    SELECT series_id, CAST(try_strptime({_strip("obs_date")}, '%Y-%m-%d') AS DATE) AS obs_date,
           {_num("value")} AS vix, realtime_start FROM vol_observations)
  WHERE vix IS NOT NULL AND obs_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY realtime_start DESC, vix DESC) = 1
)"""

ASOF_CLOSE = f"""close_at AS (
  SELECT c.series_id, c.day, CASE WHEN b.bar_date >= c.day - 7 THEN b.bar_date END AS close_date,
         CASE WHEN b.bar_date >= c.day - 7 THEN b.close END AS close
  FROM cal c ASOF LEFT JOIN bars b ON c.series_id = b.series_id AND c.day >= b.bar_date
)"""

PREV_CLOSE = """prev_at AS (
  SELECT c.series_id, c.day, CASE WHEN b.bar_date >= c.day - 14 THEN b.close END AS prev_close
  FROM (SELECT series_id, day, day - 1 AS prev_day FROM cal) c
  ASOF LEFT JOIN bars b ON c.series_id = b.series_id AND c.prev_day >= b.bar_date
)"""

RETURNS = f"""{ASOF_CLOSE},
{PREV_CLOSE},
ret AS (
  SELECT a.series_id, a.day, a.close,
         CASE WHEN a.close IS NOT NULL AND p.prev_close IS NOT NULL AND p.prev_close <> 0
              THEN {_r2("(a.close - p.prev_close) / p.prev_close * 100")} ELSE 0.0 END AS market_return,
         NOT (a.close IS NOT NULL AND p.prev_close IS NOT NULL AND p.prev_close <> 0) AS return_imputed
  FROM close_at a JOIN prev_at p USING (series_id, day)
)"""

VIX_AT = """vix_at AS (
  SELECT c.series_id, c.day, CASE WHEN v.obs_date >= c.day - 7 THEN v.vix END AS v
  FROM cal c ASOF LEFT JOIN vol v ON c.series_id = v.series_id AND c.day >= v.obs_date
)"""

SIGNALS = f"""{THRESHOLDS},
{CALENDAR},
{BARS},
{VOL},
{RETURNS},
{VIX_AT},
signals AS (
  SELECT c.series_id, c.day, coalesce(d.sentiment, 0.0) AS sentiment, r.market_return,
         coalesce(x.v, 20.0) AS vix, r.close, CAST(coalesce(d.article_count, 0) AS BIGINT) AS article_count,
         d.sentiment IS NULL AS sentiment_imputed, r.return_imputed, x.v IS NULL AS vix_imputed,
         t.sentiment_high, t.sentiment_low
  FROM cal c LEFT JOIN daily d USING (series_id, day) JOIN ret r USING (series_id, day)
  JOIN vix_at x USING (series_id, day) LEFT JOIN thr t USING (series_id)
)"""


def _pattern(s: str, r: str, v: str, hi: str, lo: str, points: bool) -> str:
    m = f"abs({s} - {r})"
    if points:
        return (
            f"(CASE WHEN {s} > {hi} AND {r} < -0.5 THEN 50 WHEN {s} < {lo} AND {r} > 0.5 THEN 40 "
            f"WHEN {m} > 1.5 AND {v} > 20 THEN 35 ELSE 0 END)"
        )
    return (
        f"(CASE WHEN {s} > {hi} AND {r} < -0.5 THEN 'positive_news_negative_market' "
        f"WHEN {s} < {lo} AND {r} > 0.5 THEN 'negative_news_positive_market' "
        f"WHEN {m} > 1.5 AND {v} > 20 THEN 'moderate_divergence_with_stress' ELSE 'none' END)"
    )


def _vix_points(v: str) -> str:
    return f"(CASE WHEN {v} > 35 THEN 50 WHEN {v} > 25 THEN 30 WHEN {v} > 20 THEN 15 ELSE 0 END)"


def _type_after(ptype: str, v: str) -> str:
    return (
        f"(CASE WHEN {ptype} = 'none' THEN (CASE WHEN {v} > 35 THEN 'panic_level_vix' "
        f"WHEN {v} > 25 THEN 'high_vix' ELSE 'none' END) ELSE {ptype} END)"
    )


def _score(s: str, r: str, v: str, hi: str, lo: str) -> str:
    mag = f"(CASE WHEN abs({s} - {r}) > 2.5 THEN 20 ELSE 0 END)"
    return f"CAST(least({_pattern(s, r, v, hi, lo, True)} + {_vix_points(v)} + {mag}, 100) AS INTEGER)"


def _risk(score: str) -> str:
    return f"(CASE WHEN {score} >= 70 THEN 'HIGH' WHEN {score} >= 50 THEN 'MEDIUM' ELSE 'LOW' END)"


SCORED = f"""{SIGNALS},
scored0 AS (
  SELECT series_id, day, sentiment, market_return, vix,
         {_score("sentiment", "market_return", "vix", "sentiment_high", "sentiment_low")} AS anomaly_score,
         {_type_after(_pattern("sentiment", "market_return", "vix", "sentiment_high", "sentiment_low", False), "vix")}
           AS divergence_type,
         {_r2("abs(sentiment - market_return)")} AS divergence_magnitude
  FROM signals
),
scored AS (
  SELECT series_id, day, sentiment, market_return, vix, anomaly_score, anomaly_score >= 50 AS is_anomaly,
         {_risk("anomaly_score")} AS risk_level, divergence_type, divergence_magnitude
  FROM scored0
)"""

LOW_CONFIDENCE = """low AS (
  SELECT series_id, CAST(count(*) AS BIGINT) AS days,
         CAST(count(*) FILTER (WHERE article_count < 100 OR parsed_count = 0) AS BIGINT) AS low_confidence_days
  FROM daily GROUP BY series_id
)"""

# --- the daily-metrics store -------------------------------------------------------------------

STORE = f"""w AS (
  SELECT *, max(CASE WHEN writer = 'live' THEN write_id END) OVER (PARTITION BY series_id, date) AS last_live
  FROM metric_writes
),
pick AS (
  SELECT series_id, date,
    max(CASE WHEN write_id = last_live THEN write_id END) AS live_id,
    max(CASE WHEN write_id = last_live AND metric_id IS NOT NULL THEN 1 ELSE 0 END) AS live_keyed,
    min(CASE WHEN writer <> 'live' AND (last_live IS NULL OR write_id > last_live) AND metric_id IS NOT NULL
             THEN write_id END) AS first_keyed,
    max(CASE WHEN writer <> 'live' AND (last_live IS NULL OR write_id > last_live) THEN write_id END) AS last_backfill
  FROM w GROUP BY series_id, date
),
chosen AS (
  SELECT CASE WHEN live_keyed = 1 THEN live_id ELSE coalesce(first_keyed, last_backfill, live_id) END AS write_id
  FROM pick
),
store AS (
  SELECT m.series_id, CAST(try_strptime(trim(m.date), '%Y-%m-%d') AS DATE) AS day,
         {_num("m.sentiment")} AS sentiment, {_num("m.market_return")} AS market_return, {_num("m.vix")} AS vix,
         CAST({_num("m.anomaly_score", "DECIMAL(38,6)")} AS INTEGER) AS anomaly_score,
         CASE WHEN m.is_anomaly IN ('true', 'True', '1') THEN 1 ELSE 0 END AS is_anomaly,
         m.risk_level, m.divergence_type, {_num("m.divergence_magnitude")} AS divergence_magnitude,
         m.writer, m.metric_id, m.write_id, {_utc("TRY_CAST(trim(m.timestamp) AS TIMESTAMPTZ)")} AS ts
  FROM metric_writes m JOIN chosen USING (write_id)
)"""


def _avg(col: str, frame: str) -> str:
    return (
        f"CAST(sum(CAST({col} AS DECIMAL(30,8))) OVER (PARTITION BY series_id ORDER BY day ROWS {frame}) AS DOUBLE)"
        f" / count({col}) OVER (PARTITION BY series_id ORDER BY day ROWS {frame})"
    )


FWD_DROP = (
    "CAST(coalesce(sum(CAST(least(market_return, 0.0) AS DECIMAL(30,8))) OVER (PARTITION BY series_id ORDER BY day"
    " ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING), 0) AS DOUBLE)"
)


def _flag(cond: str) -> str:
    return f"(CASE WHEN {cond} THEN 1 ELSE 0 END)"


GOLD = f"""{STORE},
feat AS (
  SELECT series_id, day, ts, sentiment, market_return, vix, divergence_magnitude, anomaly_score, is_anomaly,
    risk_level, divergence_type,
    {_flag("risk_level = 'HIGH'")} AS is_high_risk, {_flag("risk_level = 'MEDIUM'")} AS is_medium_risk,
    {_flag("risk_level = 'LOW'")} AS is_low_risk,
    {_flag("divergence_type = 'positive_news_negative_market'")} AS div_positive_news_negative_market,
    {_flag("divergence_type = 'negative_news_positive_market'")} AS div_negative_news_positive_market,
    {_flag("divergence_type = 'moderate_divergence_with_stress'")} AS div_moderate_divergence,
    {_flag("contains(divergence_type, 'vix')")} AS div_high_vix,
    {_flag("vix > 35")} AS vix_panic, {_flag("vix > 25 AND vix <= 35")} AS vix_high,
    {_flag("vix > 20 AND vix <= 25")} AS vix_elevated, {_flag("vix <= 20")} AS vix_normal,
    {_avg("sentiment", "BETWEEN 2 PRECEDING AND CURRENT ROW")} AS sentiment_3day_avg,
    {_avg("vix", "BETWEEN 2 PRECEDING AND CURRENT ROW")} AS vix_3day_avg,
    {_avg("market_return", "BETWEEN 2 PRECEDING AND CURRENT ROW")} AS market_return_3day_avg,
    {_avg("sentiment", "BETWEEN 6 PRECEDING AND CURRENT ROW")} AS sentiment_7day_avg,
    {_avg("vix", "BETWEEN 6 PRECEDING AND CURRENT ROW")} AS vix_7day_avg,
    {_avg("market_return", "BETWEEN 6 PRECEDING AND CURRENT ROW")} AS market_return_7day_avg,
    sentiment * market_return AS sentiment_x_market, vix * divergence_magnitude AS vix_x_divergence,
    sentiment * vix AS sentiment_x_vix,
    lag(sentiment) OVER (PARTITION BY series_id ORDER BY day) AS prev_day_sentiment,
    lag(market_return) OVER (PARTITION BY series_id ORDER BY day) AS prev_day_market,
    lag(vix) OVER (PARTITION BY series_id ORDER BY day) AS prev_day_vix,
    {FWD_DROP} AS max_future_drop
  FROM store
),
labelled AS (
  SELECT *, {_flag("max_future_drop < -3")} AS did_crash,
    CASE WHEN max_future_drop < -5 THEN 'severe' WHEN max_future_drop < -3 THEN 'moderate' ELSE 'none' END
      AS crash_severity
  FROM feat
),
gold AS (
  SELECT series_id, did_crash, crash_severity, day AS date, ts AS timestamp, sentiment, market_return, vix,
    divergence_magnitude, anomaly_score, is_anomaly, is_high_risk, is_medium_risk, is_low_risk,
    div_positive_news_negative_market, div_negative_news_positive_market, div_moderate_divergence, div_high_vix,
    vix_panic, vix_high, vix_elevated, vix_normal, sentiment_3day_avg, vix_3day_avg, market_return_3day_avg,
    sentiment_7day_avg, vix_7day_avg, market_return_7day_avg, sentiment_x_market, vix_x_divergence,
    sentiment_x_vix, prev_day_sentiment, prev_day_market, prev_day_vix, risk_level, divergence_type
  FROM labelled
),
gold_ok AS (SELECT * FROM gold WHERE COLUMNS(*) IS NOT NULL)"""

STAND_IN = """stand AS (
  SELECT series_id, date, did_crash AS actual, anomaly_score / 100.0 AS p,
         CASE WHEN anomaly_score / 100.0 > 0.5 THEN 1 ELSE 0 END AS predicted FROM gold_ok
),
cm AS (
  SELECT CAST(count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS BIGINT) AS tn,
         CAST(count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS BIGINT) AS tp
  FROM stand
)"""


def _ratio(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0), 0.0)"


def _prf(tp: str, fp: str, fn: str) -> tuple[str, str, str]:
    p = _ratio(tp, f"{tp} + {fp}")
    r = _ratio(tp, f"{tp} + {fn}")
    f1 = _ratio(f"2 * {p} * {r}", f"{p} + {r}")
    return p, r, f1


# --- live ticks -----------------------------------------------------------------------------------

TICKS = """ticks AS (SELECT * REPLACE (timezone('UTC', tick_ts) AS tick_ts) FROM live_snapshots
          QUALIFY row_number() OVER (PARTITION BY series_id, tick_ts) = 1),
sig AS (
  SELECT series_id, tick_ts, coalesce(sources.gdelt.sentiment, 0.0) AS s, coalesce(sources.market.return, 0.0) AS r,
         coalesce(sources.vix.value, 20.0) AS v,
         sources.gdelt.sentiment IS NOT NULL AND sources.market.return IS NOT NULL
           AND sources.vix.value IS NOT NULL AS has_features
  FROM ticks
),
tsc AS (
  SELECT *, """ + _score("s", "r", "v", "-0.06", "-0.45") + """ AS score,
         """ + _type_after(_pattern("s", "r", "v", "-0.06", "-0.45", False), "v") + """ AS dtype,
         """ + _r2("abs(s - r)") + """ AS mag
  FROM sig
)"""

SCAN_NEWS_RANGE_SQL = f"""WITH {ARTICLES}
SELECT record_id, gkg_date, {DAY_OF_GKG} AS day, series_id, themes, v2tone FROM arts
WHERE gkg_date BETWEEN 20230102000000 AND 20241231235959"""

FILTER_ECONOMIC_THEMES_SQL = f"""WITH {ARTICLES}
SELECT record_id, series_id, {_econ_backfill("themes")} AS econ_backfill, {_econ_live("themes")} AS econ_live
FROM arts"""

EXTRACT_TONE_SQL = f"""WITH {ARTICLES}
SELECT record_id, {_num("split_part(v2tone, ',', 1)")} AS tone FROM arts"""

DAILY_SENTIMENT_SQL = f"WITH {DAILY} SELECT * FROM daily"

LOW_CONFIDENCE_DAYS_SQL = f"WITH {DAILY}, {LOW_CONFIDENCE} SELECT * FROM low"

SENTIMENT_DISTRIBUTION_SQL = f"WITH {DISTRIBUTION} SELECT * FROM dist"

CALIBRATE_THRESHOLDS_SQL = f"WITH {THRESHOLDS} SELECT * FROM thr"

WEEKDAY_CALENDAR_SQL = f"WITH {CALENDAR} SELECT * FROM cal"

READ_PRICE_BARS_SQL = f"WITH {BARS} SELECT * FROM bars"

READ_VOLATILITY_SQL = f"WITH {VOL} SELECT * FROM vol"

LOOKUP_SENTIMENT_SQL = f"""WITH {DAILY}, {CALENDAR}
SELECT c.series_id, c.day, coalesce(d.sentiment, 0.0) AS sentiment, d.sentiment IS NULL AS sentiment_imputed,
       CAST(coalesce(d.article_count, 0) AS BIGINT) AS article_count
FROM cal c LEFT JOIN daily d USING (series_id, day)"""

ASOF_CLOSE_SQL = f"WITH {CALENDAR}, {BARS}, {ASOF_CLOSE} SELECT * FROM close_at"

DAILY_RETURN_SQL = f"""WITH {CALENDAR}, {BARS}, {RETURNS}
SELECT series_id, day, market_return, return_imputed FROM ret"""

ASOF_VOLATILITY_SQL = f"""WITH {CALENDAR}, {VOL}, {VIX_AT}
SELECT series_id, day, coalesce(v, 20.0) AS vix, v IS NULL AS vix_imputed FROM vix_at"""

DAILY_SIGNALS_SQL = f"WITH {SIGNALS} SELECT * FROM signals"

DIVERGENCE_PATTERN_SQL = f"""WITH {SIGNALS}
SELECT series_id, day,
  {_pattern("sentiment", "market_return", "vix", "sentiment_high", "sentiment_low", True)} AS pattern_points,
  {_pattern("sentiment", "market_return", "vix", "sentiment_high", "sentiment_low", False)} AS pattern_type
FROM signals"""

VOLATILITY_POINTS_SQL = f"""WITH {SIGNALS}
SELECT series_id, day, {_vix_points("vix")} AS vix_points,
  {_type_after(_pattern("sentiment", "market_return", "vix", "sentiment_high", "sentiment_low", False), "vix")}
    AS type_after_vix
FROM signals"""

DIVERGENCE_MAGNITUDE_SQL = f"""WITH {SIGNALS}
SELECT series_id, day, {_r2("abs(sentiment - market_return)")} AS divergence_magnitude,
  abs(sentiment - market_return) AS divergence_magnitude_raw,
  CASE WHEN abs(sentiment - market_return) > 2.5 THEN 20 ELSE 0 END AS magnitude_points
FROM signals"""

ANOMALY_SCORE_SQL = f"WITH {SCORED} SELECT * FROM scored"

ANOMALY_ROWS_SQL = f"""WITH {SCORED}
SELECT series_id, day, sentiment, market_return, vix, anomaly_score, risk_level, divergence_type,
       divergence_magnitude FROM scored WHERE is_anomaly"""

ORDERED_SERIES_SQL = f"""WITH {SCORED}
SELECT series_id, day, anomaly_score, risk_level, divergence_type FROM scored ORDER BY series_id, day"""

EXPLANATION_PROMPTS_SQL = f"""WITH {SCORED}
SELECT series_id, day, st AS sentiment_text, rt AS return_text, vt AS vix_text,
       printf('{PROMPT_TEMPLATE}', st, rt, vt, divergence_type) AS prompt
FROM (SELECT *, printf('%.2f', {_r2("sentiment")}) AS st, printf('%.2f', {_r2("market_return")}) AS rt,
             printf('%.1f', {_r2("vix", 1)}) AS vt FROM scored WHERE is_anomaly)"""

BACKFILL_SUMMARY_SQL = f"""WITH {SCORED}, {LOW_CONFIDENCE},
per AS (
  SELECT s.series_id, CAST(count(*) AS BIGINT) AS days, CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS anomaly_days,
         CAST(count(*) FILTER (WHERE risk_level = 'HIGH') AS BIGINT) AS high_days,
         CAST(count(*) FILTER (WHERE risk_level = 'MEDIUM') AS BIGINT) AS medium_days
  FROM scored s GROUP BY s.series_id
),
per_lc AS (SELECT p.*, CAST(coalesce(l.low_confidence_days, 0) AS BIGINT) AS low_confidence_days
           FROM per p LEFT JOIN low l USING (series_id)),
both_levels AS (
  SELECT * FROM per_lc
  UNION ALL
  SELECT NULL, sum(days), sum(anomaly_days), sum(high_days), sum(medium_days), sum(low_confidence_days) FROM per_lc
)
SELECT CAST(series_id AS BIGINT) AS series_id, CAST(days AS BIGINT) AS days, CAST(anomaly_days AS BIGINT) AS anomaly_days,
       CAST(anomaly_days AS DOUBLE) / days AS anomaly_rate, CAST(high_days AS BIGINT) AS high_days,
       CAST(medium_days AS BIGINT) AS medium_days, CAST(high_days AS BIGINT) AS explained_days,
       CAST(low_confidence_days AS BIGINT) AS low_confidence_days
FROM both_levels"""

SOURCE_QUALITY_SQL = f"""WITH {SIGNALS},
per AS (
  SELECT series_id, count(*) AS n, count(*) FILTER (WHERE sentiment_imputed) AS news,
         count(*) FILTER (WHERE return_imputed) AS market, count(*) FILTER (WHERE vix_imputed) AS vix,
         count(*) FILTER (WHERE close IS NULL) AS no_close_days
  FROM signals GROUP BY series_id
)
SELECT series_id, src AS source, CAST(n - imp AS BIGINT) AS observed_days, CAST(imp AS BIGINT) AS imputed_days,
       CAST(no_close_days AS BIGINT) AS no_close_days
FROM per, LATERAL (VALUES ('news', news), ('market', market), ('vix', vix)) t(src, imp)"""

NORMALIZE_TYPES_SQL = f"""SELECT write_id, series_id, CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) AS day,
  {_utc("TRY_CAST(trim(timestamp) AS TIMESTAMPTZ)")} AS ts, writer,
  {_num("sentiment")} AS sentiment, {_num("market_return")} AS market_return, {_num("vix")} AS vix,
  CAST({_num("anomaly_score", "DECIMAL(38,6)")} AS INTEGER) AS anomaly_score,
  CASE WHEN is_anomaly IN ('true', 'True', '1') THEN 1 ELSE 0 END AS is_anomaly,
  {_num("divergence_magnitude")} AS divergence_magnitude
FROM metric_writes"""

READ_DAILY_METRICS_SQL = f"""WITH {STORE}
SELECT series_id, day, sentiment, market_return, vix, anomaly_score, is_anomaly, risk_level, divergence_type,
       divergence_magnitude, writer, metric_id, write_id FROM store"""

RISK_FLAGS_SQL = f"""WITH {STORE}
SELECT series_id, day, {_flag("risk_level = 'HIGH'")} AS is_high_risk, {_flag("risk_level = 'MEDIUM'")} AS is_medium_risk,
       {_flag("risk_level = 'LOW'")} AS is_low_risk FROM store"""

DIVERGENCE_FLAGS_SQL = f"""WITH {STORE}
SELECT series_id, day,
  {_flag("divergence_type = 'positive_news_negative_market'")} AS div_positive_news_negative_market,
  {_flag("divergence_type = 'negative_news_positive_market'")} AS div_negative_news_positive_market,
  {_flag("divergence_type = 'moderate_divergence_with_stress'")} AS div_moderate_divergence,
  {_flag("contains(divergence_type, 'vix')")} AS div_high_vix
FROM store"""

VOLATILITY_BANDS_SQL = f"""WITH {STORE}
SELECT series_id, day, {_flag("vix > 35")} AS vix_panic, {_flag("vix > 25 AND vix <= 35")} AS vix_high,
       {_flag("vix > 20 AND vix <= 25")} AS vix_elevated, {_flag("vix <= 20")} AS vix_normal FROM store"""

INTERACTION_TERMS_SQL = f"""WITH {STORE}
SELECT series_id, day, sentiment * market_return AS sentiment_x_market, vix * divergence_magnitude AS vix_x_divergence,
       sentiment * vix AS sentiment_x_vix FROM store"""

ROLLING_MEANS_SQL = f"""WITH {GOLD}
SELECT series_id, day, sentiment_3day_avg, vix_3day_avg, market_return_3day_avg, sentiment_7day_avg, vix_7day_avg,
       market_return_7day_avg FROM feat"""

LAG_FEATURES_SQL = f"""WITH {GOLD}
SELECT series_id, day, prev_day_sentiment, prev_day_market, prev_day_vix FROM feat"""

FUTURE_RETURNS_SQL = f"""WITH {STORE}
SELECT series_id, day, """ + ", ".join(
    f"lead(market_return, {i}) OVER (PARTITION BY series_id ORDER BY day) AS future_return_day{i}" for i in range(1, 8)
) + " FROM store"

FORWARD_DROP_SQL = f"WITH {GOLD} SELECT series_id, day, max_future_drop FROM feat"

CRASH_LABELS_SQL = f"WITH {GOLD} SELECT series_id, day, did_crash, crash_severity FROM labelled"

SAME_DAY_LABEL_SQL = f"WITH {STORE} SELECT series_id, day, market_return < -2 AS did_crash FROM store"

GOLD_TRAINING_SET_SQL = f"WITH {GOLD} SELECT * FROM gold_ok"

WRITE_GOLD_SQL = GOLD_TRAINING_SET_SQL

READ_TRAINING_SET_SQL = GOLD_TRAINING_SET_SQL

DATASET_SUMMARY_SQL = f"""WITH {GOLD}
SELECT CAST((SELECT count(*) FROM store) AS BIGINT) AS input_rows, CAST(count(*) AS BIGINT) AS output_rows,
       CAST((SELECT count(*) FROM store) - count(*) AS BIGINT) AS dropped_rows, 29 AS feature_count,
       CAST(count(*) FILTER (WHERE did_crash = 1) AS BIGINT) AS crash_rows,
       CAST(count(*) FILTER (WHERE is_anomaly = 1) AS BIGINT) AS anomaly_rows,
       CAST(count(*) FILTER (WHERE is_high_risk = 1) AS BIGINT) AS high_risk_rows,
       CAST(count(*) FILTER (WHERE is_medium_risk = 1) AS BIGINT) AS medium_risk_rows
FROM gold_ok"""

CHRONOLOGICAL_SPLIT_SQL = f"""WITH {GOLD}
SELECT series_id, date,
  CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY date)
            <= floor(count(*) OVER (PARTITION BY series_id) * 0.8) THEN 'train' ELSE 'test' END AS split
FROM gold_ok"""

CONFUSION_MATRIX_SQL = f"WITH {GOLD}, {STAND_IN} SELECT * FROM cm"

_P1, _R1, _F1 = _prf("tp", "fp", "fn")
_P0, _R0, _F0 = _prf("tn", "fn", "fp")

BINARY_METRICS_SQL = f"""WITH {GOLD}, {STAND_IN}
SELECT CAST(tp + tn AS DOUBLE) / (tn + fp + fn + tp) AS accuracy, {_P1} AS precision, {_R1} AS recall, {_F1} AS f1
FROM cm"""

CLASSIFICATION_REPORT_SQL = f"""WITH {GOLD}, {STAND_IN},
m AS (SELECT *, {_P0} AS p0, {_R0} AS r0, {_F0} AS f0, {_P1} AS p1, {_R1} AS r1, {_F1} AS f1_,
             tn + fp AS s0, fn + tp AS s1 FROM cm)
SELECT 'Normal' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM m
UNION ALL SELECT 'Crash', p1, r1, f1_, CAST(s1 AS BIGINT) FROM m
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, CAST(s0 + s1 AS BIGINT) FROM m
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(CAST(s0 + s1 AS DOUBLE), 0), 0.0),
  coalesce((r0 * s0 + r1 * s1) / nullif(CAST(s0 + s1 AS DOUBLE), 0), 0.0),
  coalesce((f0 * s0 + f1_ * s1) / nullif(CAST(s0 + s1 AS DOUBLE), 0), 0.0), CAST(s0 + s1 AS BIGINT) FROM m"""

ROC_AUC_SQL = f"""WITH {GOLD}, {STAND_IN},
pv AS (SELECT p, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual = 0) AS neg
       FROM stand GROUP BY p),
cum AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
        FROM pv),
agg AS (SELECT sum(pos * (2 * below + neg)) AS num, sum(pos) AS positives, sum(neg) AS negatives FROM cum)
SELECT CASE WHEN positives * negatives > 0 THEN CAST(num AS DOUBLE) / (2.0 * positives * negatives) END AS auc,
  CASE WHEN CAST(num AS DOUBLE) / nullif(2.0 * positives * negatives, 0) > 0.9 THEN 'excellent'
       WHEN CAST(num AS DOUBLE) / nullif(2.0 * positives * negatives, 0) > 0.8 THEN 'good'
       WHEN CAST(num AS DOUBLE) / nullif(2.0 * positives * negatives, 0) > 0.7 THEN 'decent' END AS grade,
  CAST(coalesce(positives, 0) AS BIGINT) AS positives, CAST(coalesce(negatives, 0) AS BIGINT) AS negatives
FROM agg"""

SAMPLE_PREDICTIONS_SQL = f"""WITH {GOLD}, {STAND_IN},
split AS (
  SELECT series_id, date, row_number() OVER (PARTITION BY series_id ORDER BY date) AS pos,
         count(*) OVER (PARTITION BY series_id) AS n FROM gold_ok
)
SELECT s.series_id, s.date, s.actual, s.predicted, s.p AS probability, s.predicted = s.actual AS match
FROM stand s JOIN split USING (series_id, date)
WHERE pos > floor(n * 0.8)
ORDER BY s.series_id, s.date LIMIT 10"""

READ_PRICE_CHART_SQL = """WITH p AS (SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at) FROM chart_payloads QUALIFY row_number() OVER (PARTITION BY series_id, fetched_at) = 1)
SELECT series_id, fetched_at,
  coalesce(list_filter(payload.chart.result[1].indicators.quote[1].close, lambda x: x IS NOT NULL), []::DOUBLE[]) AS closes,
  CAST(len(coalesce(list_filter(payload.chart.result[1].indicators.quote[1].close, lambda x: x IS NOT NULL), []::DOUBLE[])) AS INTEGER) AS n_closes,
  payload.chart.error.code AS error_code
FROM p"""

LATEST_RETURN_SQL = f"""WITH p AS (SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at) FROM chart_payloads QUALIFY row_number() OVER (PARTITION BY series_id, fetched_at) = 1),
c AS (SELECT series_id, fetched_at,
        coalesce(list_filter(payload.chart.result[1].indicators.quote[1].close, lambda x: x IS NOT NULL), []::DOUBLE[]) AS cl
      FROM p),
e AS (SELECT series_id, fetched_at, CASE WHEN len(cl) >= 2 THEN cl[-1] END AS c1,
        CASE WHEN len(cl) >= 2 THEN cl[-2] END AS c0 FROM c)
SELECT series_id, fetched_at,
  CASE WHEN c0 IS NOT NULL AND c0 <> 0 THEN {_r2("(c1 - c0) / c0 * 100")} ELSE 0.0 END AS market_return,
  CASE WHEN c0 IS NOT NULL AND c0 <> 0 THEN {_r2("c1")} ELSE 0.0 END AS close,
  coalesce(c0 IS NOT NULL AND c0 <> 0, false) AS return_available
FROM e"""

LATEST_VOLATILITY_SQL = f"""WITH {VOL},
t AS (SELECT DISTINCT series_id, {_utc("tick_ts")} AS tick_ts, CAST({_utc("tick_ts")} AS DATE) AS d FROM live_snapshots),
a AS (SELECT t.series_id, t.tick_ts, CASE WHEN v.obs_date >= t.d - 7 THEN v.vix END AS x
      FROM t ASOF LEFT JOIN vol v ON t.series_id = v.series_id AND t.d >= v.obs_date)
SELECT series_id, tick_ts, coalesce(x, 20.0) AS vix, x IS NULL AS vix_imputed FROM a"""

SERVING_FEATURES_SQL = f"""WITH {TICKS}
SELECT series_id, tick_ts, s AS sentiment, r AS market_return, v AS vix, mag AS divergence_magnitude,
  score AS anomaly_score, {_flag("score >= 50")} AS is_anomaly, {_flag("score >= 70")} AS is_high_risk,
  {_flag("score >= 50 AND score < 70")} AS is_medium_risk, {_flag("score < 50")} AS is_low_risk,
  0 AS div_positive_news_negative_market, 0 AS div_negative_news_positive_market, 0 AS div_moderate_divergence,
  {_flag("v > 25")} AS div_high_vix, {_flag("v > 35")} AS vix_panic, {_flag("v > 25 AND v <= 35")} AS vix_high,
  {_flag("v > 20 AND v <= 25")} AS vix_elevated, {_flag("v <= 20")} AS vix_normal,
  s AS sentiment_3day_avg, v AS vix_3day_avg, r AS market_return_3day_avg, s AS sentiment_7day_avg,
  v AS vix_7day_avg, r AS market_return_7day_avg, s * r AS sentiment_x_market, v * mag AS vix_x_divergence,
  s * v AS sentiment_x_vix, s AS prev_day_sentiment, r AS prev_day_market, v AS prev_day_vix
FROM tsc"""

PREDICTION_CONFIDENCE_SQL = f"""WITH {TICKS},
p AS (SELECT series_id, tick_ts, CASE WHEN has_features THEN score / 100.0 END AS crash_probability FROM tsc)
SELECT series_id, tick_ts, crash_probability, coalesce(crash_probability > 0.5, false) AS crash_predicted,
  CASE WHEN crash_probability IS NULL THEN 'unavailable'
       WHEN crash_probability > 0.7 OR crash_probability < 0.3 THEN 'high' ELSE 'medium' END AS confidence
FROM p"""

TICK_STATUS_SQL = f"""WITH {TICKS}
SELECT series_id, tick_ts, CASE WHEN score >= 50 THEN 'anomaly' ELSE 'normal' END AS status, s AS sentiment,
  r AS market_return, v AS vix, CASE WHEN has_features THEN score / 100.0 END AS ml_crash_prob,
  'gdelt_csv' AS data_source
FROM tsc"""


def _store_rows(src: str) -> str:
    return f"""SELECT series_id, day, metric_id, ts,
    CAST({_r2("sentiment", 4)} AS DECIMAL(12,4)) AS sentiment,
    CAST({_r2("market_return", 4)} AS DECIMAL(12,4)) AS market_return,
    CAST({_r2("vix", 2)} AS DECIMAL(8,2)) AS vix, anomaly_score, is_anomaly = 1 AS is_anomaly, risk_level,
    divergence_type, CAST({_r2("divergence_magnitude", 4)} AS DECIMAL(12,4)) AS divergence_magnitude,
    writer = 'backfill' AS backfilled
  FROM {src}"""


INSERT_DAILY_METRICS_SQL = f"""WITH {SCORED}, {STORE},
old AS ({_store_rows("store")}),
new AS (
  SELECT series_id, day, 'daily_' || strftime(day, '%Y%m%d') AS metric_id,
    {_utc("CAST(day AS TIMESTAMP) + INTERVAL 12 HOUR")} AS ts0,
    CAST({_r2("sentiment", 4)} AS DECIMAL(12,4)) AS sentiment,
    CAST({_r2("market_return", 4)} AS DECIMAL(12,4)) AS market_return,
    CAST({_r2("vix", 2)} AS DECIMAL(8,2)) AS vix, anomaly_score, anomaly_score >= 50 AS is_anomaly, risk_level,
    divergence_type, CAST({_r2("divergence_magnitude", 4)} AS DECIMAL(12,4)) AS divergence_magnitude,
    true AS backfilled
  FROM scored
)
SELECT o.* FROM old o WHERE o.metric_id IS NOT NULL OR NOT EXISTS (SELECT 1 FROM new n WHERE n.series_id = o.series_id AND n.day = o.day)
UNION ALL
SELECT n.series_id, n.day, n.metric_id, CAST(day AS TIMESTAMP) + INTERVAL 12 HOUR, n.sentiment, n.market_return, n.vix,
       n.anomaly_score, n.is_anomaly, n.risk_level, n.divergence_type, n.divergence_magnitude, n.backfilled
FROM new n WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.series_id = n.series_id AND o.day = n.day AND o.metric_id IS NOT NULL)"""

UPSERT_DAILY_METRICS_SQL = f"""WITH {STORE}, {TICKS},
old AS ({_store_rows("store")}),
lt AS (
  SELECT series_id, CAST(tick_ts AS DATE) AS day, NULL::VARCHAR AS metric_id, tick_ts AS ts,
    CAST({_r2("s", 4)} AS DECIMAL(12,4)) AS sentiment, CAST({_r2("r", 4)} AS DECIMAL(12,4)) AS market_return,
    CAST({_r2("v", 2)} AS DECIMAL(8,2)) AS vix, score AS anomaly_score, score >= 50 AS is_anomaly,
    {_risk("score")} AS risk_level, dtype AS divergence_type, CAST({_r2("mag", 4)} AS DECIMAL(12,4)) AS divergence_magnitude,
    false AS backfilled
  FROM tsc
  QUALIFY row_number() OVER (PARTITION BY series_id, CAST(tick_ts AS DATE) ORDER BY tick_ts DESC) = 1
)
SELECT * FROM lt
UNION ALL
SELECT o.* FROM old o WHERE NOT EXISTS (SELECT 1 FROM lt WHERE lt.series_id = o.series_id AND lt.day = o.day)"""

_BARS_ALL = BARS
_HIST = f"""{STORE}, {_BARS_ALL},
hist AS (
  SELECT s.series_id, s.day, s.sentiment, s.market_return, s.vix,
         CASE WHEN b.bar_date >= s.day - 7 THEN b.close END AS close_price, s.market_return < -2 AS did_crash
  FROM store s ASOF LEFT JOIN bars b ON s.series_id = b.series_id AND s.day >= b.bar_date
)"""

READ_HISTORY_CSV_SQL = f"WITH {_HIST} SELECT * FROM hist"

LAG_FEATURES_FILLED_SQL = f"""WITH {_HIST}
SELECT series_id, day, """ + ", ".join(
    f"coalesce(lag({c}) OVER (PARTITION BY series_id ORDER BY day), first({c}) OVER (PARTITION BY series_id ORDER BY day"
    f" ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS prev_{n}"
    for n, c in (("sentiment", "sentiment"), ("market", "market_return"), ("vix", "vix"))
) + " FROM hist"


DIVERGENCE_STREAKS_SQL = f"""WITH {SCORED},
f AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY day) AS pos FROM scored),
a AS (SELECT *, pos - row_number() OVER (PARTITION BY series_id ORDER BY day) AS run FROM f WHERE is_anomaly)
SELECT series_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS BIGINT) AS days,
       max(anomaly_score) AS peak_score, arg_max(risk_level, anomaly_score) AS peak_risk,
       CAST(count(*) FILTER (WHERE risk_level = 'HIGH') AS BIGINT) AS high_days
FROM a GROUP BY series_id, run"""


_SPLIT = f"""{GOLD},
cls AS (SELECT did_crash, count(*) AS k FROM gold_ok GROUP BY did_crash)"""

CLASS_WEIGHTS_SQL = f"""WITH {_SPLIT},
train AS (SELECT did_crash, k - CAST(ceil(k * 0.2) AS BIGINT) AS n FROM cls)
SELECT CAST(coalesce(sum(n) FILTER (WHERE did_crash = 0), 0) AS BIGINT) AS train_negatives,
       CAST(coalesce(sum(n) FILTER (WHERE did_crash = 1), 0) AS BIGINT) AS train_positives,
       CAST(sum(n) FILTER (WHERE did_crash = 0) AS DOUBLE) / nullif(sum(n) FILTER (WHERE did_crash = 1), 0) AS pos_weight
FROM train"""

LABEL_DISTRIBUTION_SQL = f"""WITH {_SPLIT},
parts AS (
  SELECT 'test' AS split, did_crash, CAST(ceil(k * 0.2) AS BIGINT) AS rows FROM cls
  UNION ALL SELECT 'train', did_crash, k - CAST(ceil(k * 0.2) AS BIGINT) FROM cls
  UNION ALL SELECT 'all', did_crash, k FROM cls
)
SELECT split, CAST(did_crash AS INTEGER) AS did_crash, rows, CAST(rows AS DOUBLE) / sum(rows) OVER (PARTITION BY split) AS share
FROM parts WHERE rows > 0"""

WRITE_BRONZE_LIVE_SQL = """WITH t AS (SELECT * REPLACE (timezone('UTC', tick_ts) AS tick_ts) FROM live_snapshots
           QUALIFY row_number() OVER (PARTITION BY series_id, tick_ts) = 1)
SELECT series_id, tick_ts, tick_date, sources.gdelt.sentiment AS sentiment, sources.market.return AS market_return,
       sources.market.close AS close, sources.vix.value AS vix FROM t"""

WRITE_BRONZE_DAILY_SQL = f"""WITH {SIGNALS}
SELECT series_id, day, kind, value, source, timezone('UTC', CAST(day AS TIMESTAMPTZ) + INTERVAL 12 HOUR) AS fetched_at
FROM signals, LATERAL (VALUES ('news', sentiment, 'news_articles'), ('market', market_return, 'price_bars'),
                              ('vix', vix, 'vol_observations')) k(kind, value, source)"""

EXPLAIN_ANOMALIES_SQL = f"""WITH {SCORED}
SELECT series_id, day, risk_level,
  CASE WHEN risk_level = 'HIGH' THEN 'generated' ELSE 'default' END AS kind,
  CASE WHEN risk_level = 'HIGH'
       THEN printf('News tone of %s against a market move of %s%% with volatility at %s points to %s.',
                   printf('%.2f', {_r2("sentiment")}), printf('%.2f', {_r2("market_return")}),
                   printf('%.1f', {_r2("vix", 1)}), replace(divergence_type, '_', ' '))
       ELSE '{MEDIUM_DEFAULT_TEXT}' END AS explanation
FROM scored WHERE is_anomaly"""


def _template(s: str, r: str, v: str, dtype: str) -> str:
    return (
        "printf('News tone of %s against a market move of %s%% with volatility at %s points to %s.', "
        f"printf('%.2f', {_r2(s)}), printf('%.2f', {_r2(r)}), printf('%.1f', {_r2(v, 1)}), replace({dtype}, '_', ' '))"
    )


_BACKFILL_EVENTS = f"""{SCORED},
bev AS (
  SELECT 'evt_' || strftime(day, '%Y%m%d') || '_' || printf('%08x', series_id)
           AS event_id,
         series_id, CAST(day AS TIMESTAMP) + INTERVAL 12 HOUR AS ts, day, sentiment, market_return, vix, anomaly_score,
         risk_level, divergence_type, divergence_magnitude,
         CASE WHEN risk_level = 'HIGH' THEN {_template("sentiment", "market_return", "vix", "divergence_type")}
              ELSE '{MEDIUM_DEFAULT_TEXT}' END AS explanation
  FROM scored WHERE is_anomaly
)"""

_LIVE_EVENTS = f"""{TICKS},
lev AS (
  SELECT 'evt_' || strftime(tick_ts, '%Y%m%d%H%M%S') || '_'
           || printf('%08x', series_id) AS event_id,
         series_id, s AS sentiment, r AS market_return, v AS vix, score AS anomaly_score, {_risk("score")} AS risk_level,
         dtype AS divergence_type, mag AS divergence_magnitude,
         {_template("s", "r", "v", "dtype")} AS explanation, tick_ts,
         NULL::DOUBLE AS ml_crash_probability
  FROM tsc WHERE score >= 50
)"""

WRITE_BACKFILL_EVENTS_SQL = f"WITH {_BACKFILL_EVENTS} SELECT * FROM bev"

WRITE_LIVE_EVENTS_SQL = f"WITH {_LIVE_EVENTS} SELECT * FROM lev"

MERGE_BACKFILL_AND_LIVE_SQL = f"""WITH {_BACKFILL_EVENTS}, {_LIVE_EVENTS}
SELECT event_id, series_id, ts, day, sentiment, market_return, vix, anomaly_score, risk_level, divergence_type,
       divergence_magnitude, NULL::DOUBLE AS ml_crash_probability, true AS backfilled FROM bev
UNION ALL
SELECT event_id, series_id, tick_ts, CAST(tick_ts AS DATE), sentiment, market_return, vix, anomaly_score, risk_level,
       divergence_type, divergence_magnitude, ml_crash_probability, false FROM lev"""


def statements() -> dict[str, str]:
    """Job name to the DuckDB statement that restates it."""
    return {
        "scan_news_range": SCAN_NEWS_RANGE_SQL,
        "filter_economic_themes": FILTER_ECONOMIC_THEMES_SQL,
        "extract_tone": EXTRACT_TONE_SQL,
        "daily_sentiment": DAILY_SENTIMENT_SQL,
        "low_confidence_days": LOW_CONFIDENCE_DAYS_SQL,
        "sentiment_distribution": SENTIMENT_DISTRIBUTION_SQL,
        "calibrate_thresholds": CALIBRATE_THRESHOLDS_SQL,
        "weekday_calendar": WEEKDAY_CALENDAR_SQL,
        "read_price_bars": READ_PRICE_BARS_SQL,
        "read_volatility": READ_VOLATILITY_SQL,
        "lookup_sentiment": LOOKUP_SENTIMENT_SQL,
        "asof_close": ASOF_CLOSE_SQL,
        "daily_return": DAILY_RETURN_SQL,
        "asof_volatility": ASOF_VOLATILITY_SQL,
        "daily_signals": DAILY_SIGNALS_SQL,
        "divergence_pattern": DIVERGENCE_PATTERN_SQL,
        "volatility_points": VOLATILITY_POINTS_SQL,
        "divergence_magnitude": DIVERGENCE_MAGNITUDE_SQL,
        "anomaly_score": ANOMALY_SCORE_SQL,
        "anomaly_rows": ANOMALY_ROWS_SQL,
        "ordered_series": ORDERED_SERIES_SQL,
        "explanation_prompts": EXPLANATION_PROMPTS_SQL,
        "backfill_summary": BACKFILL_SUMMARY_SQL,
        "source_quality": SOURCE_QUALITY_SQL,
        "normalize_types": NORMALIZE_TYPES_SQL,
        "read_daily_metrics": READ_DAILY_METRICS_SQL,
        "risk_flags": RISK_FLAGS_SQL,
        "divergence_flags": DIVERGENCE_FLAGS_SQL,
        "volatility_bands": VOLATILITY_BANDS_SQL,
        "interaction_terms": INTERACTION_TERMS_SQL,
        "rolling_means": ROLLING_MEANS_SQL,
        "lag_features": LAG_FEATURES_SQL,
        "future_returns": FUTURE_RETURNS_SQL,
        "forward_drop": FORWARD_DROP_SQL,
        "crash_labels": CRASH_LABELS_SQL,
        "same_day_label": SAME_DAY_LABEL_SQL,
        "gold_training_set": GOLD_TRAINING_SET_SQL,
        "write_gold": WRITE_GOLD_SQL,
        "read_training_set": READ_TRAINING_SET_SQL,
        "dataset_summary": DATASET_SUMMARY_SQL,
        "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
        "confusion_matrix": CONFUSION_MATRIX_SQL,
        "binary_metrics": BINARY_METRICS_SQL,
        "classification_report": CLASSIFICATION_REPORT_SQL,
        "roc_auc": ROC_AUC_SQL,
        "sample_predictions": SAMPLE_PREDICTIONS_SQL,
        "read_price_chart": READ_PRICE_CHART_SQL,
        "latest_return": LATEST_RETURN_SQL,
        "latest_volatility": LATEST_VOLATILITY_SQL,
        "serving_features": SERVING_FEATURES_SQL,
        "prediction_confidence": PREDICTION_CONFIDENCE_SQL,
        "tick_status": TICK_STATUS_SQL,
        "insert_daily_metrics": INSERT_DAILY_METRICS_SQL,
        "upsert_daily_metrics": UPSERT_DAILY_METRICS_SQL,
        "read_history_csv": READ_HISTORY_CSV_SQL,
        "lag_features_filled": LAG_FEATURES_FILLED_SQL,
        "divergence_streaks": DIVERGENCE_STREAKS_SQL,
        "class_weights": CLASS_WEIGHTS_SQL,
        "label_distribution": LABEL_DISTRIBUTION_SQL,
        "write_bronze_live": WRITE_BRONZE_LIVE_SQL,
        "write_bronze_daily": WRITE_BRONZE_DAILY_SQL,
        "explain_anomalies": EXPLAIN_ANOMALIES_SQL,
        "write_backfill_events": WRITE_BACKFILL_EVENTS_SQL,
        "write_live_events": WRITE_LIVE_EVENTS_SQL,
        "merge_backfill_and_live": MERGE_BACKFILL_AND_LIVE_SQL,
    }
