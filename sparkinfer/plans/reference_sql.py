"""Reference SQL (DuckDB dialect) stating what the jobs of this package return.

Each constant is one query over views named after the input tables (polls,
contests, outcomes, pollsters, units, funding_rounds). The tests run it
beside the Spark job on the same Parquet files and compare the rows. The SQL
is written from the definitions of the jobs, not from their Spark plans:
windows where the jobs use joins, ``arg_min`` where they use ``min_by``.

Floating-point literals are written with an exponent so that DuckDB reads
them as doubles, not decimals. DuckDB has no normal distribution function,
so the upper normal tail is spelled out with the same rational approximation
the Spark expression uses (``normal_tail_sql``); the tests check that
approximation separately against ``math.erfc``.
"""

from __future__ import annotations

from sparkinfer.functions import stats


def _f(x: float) -> str:
    """A double literal that round-trips exactly."""
    return f"{float(x):.17e}"


def _horner(a: str, coefficients: tuple[float, ...]) -> str:
    acc = _f(coefficients[0])
    for c in coefficients[1:]:
        acc = f"({acc} * {a} + {_f(c)})"
    return acc


def normal_tail_sql(z: str) -> str:
    """SQL for P(Z > z) of a standard normal, ``z`` being a column name."""
    a = f"abs({z})"
    fraction = f"({a} + {_f(0.65)})"
    for k in (4.0, 3.0, 2.0, 1.0):
        fraction = f"({a} + {_f(k)} / {fraction})"
    body = (
        f"CASE WHEN {a} < {_f(stats._HART_CUTOFF)} THEN "
        f"{_horner(a, stats._HART_NUMERATOR)} / {_horner(a, stats._HART_DENOMINATOR)} "
        f"ELSE 1.0e0 / ({fraction} * {_f(stats._SQRT_2PI)}) END"
    )
    q = f"(exp(-({a} * {a}) / 2.0e0) * ({body}))"
    return f"(CASE WHEN {z} < 0 THEN 1.0e0 - {q} ELSE {q} END)"


def _prob_above_zero(mean: str, se: str) -> str:
    """P(normal(mean, se) > 0), a point mass at se = 0, NULL on NULL input."""
    return (
        f"CASE WHEN {mean} IS NULL OR {se} IS NULL THEN NULL "
        f"WHEN {se} = 0 THEN (CASE WHEN {mean} > 0 THEN 1.0e0 ELSE 0.0e0 END) "
        f"ELSE {normal_tail_sql(f'((0.0e0 - {mean}) / {se})')} END"
    )


GOOD = "(grade IN ('A+', 'A', 'A-', 'B+') OR grade IS NULL)"
FINAL_WEEK = "enddate >= election_date - 8"
SUMMER = "enddate >= election_date - 130"
SPREAD = "share_a / 100.0e0 - share_b / 100.0e0"
Z = _f(stats.Z_975)

# Current polls joined to their contest; current outcomes.
_CUR = f"""
cur AS (
  SELECT * FROM polls
  QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY version DESC) = 1
),
cp AS (
  SELECT p.*, c.election_date, {SPREAD} AS spread
  FROM cur p JOIN contests c USING (contest_id)
)"""

_CO = """
co AS (
  SELECT *, actual_a / 100.0e0 - actual_b / 100.0e0 AS actual_spread FROM outcomes
  QUALIFY row_number() OVER (PARTITION BY contest_id, state ORDER BY certified_at DESC) = 1
)"""


# --------------------------------------------------------------------------
# National estimate


LATEST_POLLS_PER_POLLSTER = f"""
WITH {_CUR}
SELECT contest_id, pollster, poll_id, enddate, grade, spread
FROM cp
WHERE state = 'U.S.' AND {GOOD} AND {FINAL_WEEK}
QUALIFY enddate = max(enddate) OVER (PARTITION BY contest_id, pollster)
"""


def _posterior(src: str, est: str, sigma: str, tau: float, keep: str) -> str:
    tau2 = _f(tau * tau)
    return f"""
post AS (
  SELECT *, {sigma} * {sigma} / ({sigma} * {sigma} + {tau2}) AS b,
         CASE WHEN {sigma} * {sigma} = 0 THEN 0.0e0
              ELSE sqrt(1.0e0 / (1.0e0 / ({sigma} * {sigma}) + 1.0e0 / {tau2})) END AS posterior_se
  FROM {src}
),
post2 AS (
  SELECT *, b * 0.0e0 + (1.0e0 - b) * {est} AS posterior_mean FROM post
)
SELECT {keep}
FROM (
  SELECT *, posterior_mean - 1.96e0 * posterior_se AS credible_lower,
         posterior_mean + 1.96e0 * posterior_se AS credible_upper,
         {_prob_above_zero('posterior_mean', 'posterior_se')} AS p_lead
  FROM post2
)"""


_POOL = """
  SELECT contest_id, count(*) AS n, avg(spread) AS avg,
         stddev_samp(spread) / sqrt(CAST(count(*) AS DOUBLE)) AS se
  FROM latest GROUP BY contest_id
"""

NATIONAL_LEAD_PROBABILITY = f"""
WITH {_CUR},
latest AS (
  SELECT * FROM cp
  WHERE spread IS NOT NULL AND state = 'U.S.' AND {GOOD} AND {FINAL_WEEK}
  QUALIFY enddate = max(enddate) OVER (PARTITION BY contest_id, pollster)
),
pooled AS (
  SELECT *, avg - 1.96e0 * se AS lower, avg + 1.96e0 * se AS upper FROM ({_POOL})
),
{_posterior('pooled', 'avg', 'se', 0.035,
            'contest_id, n, avg, se, lower, upper, posterior_mean, posterior_se, '
            'credible_lower, credible_upper, p_lead')}
"""

POOLED_NATIONAL_ESTIMATE = f"""
WITH latest AS (
  SELECT * FROM ({LATEST_POLLS_PER_POLLSTER}) WHERE spread IS NOT NULL
)
SELECT contest_id, n, avg, se, avg - 1.96e0 * se AS lower, avg + 1.96e0 * se AS upper
FROM ({_POOL})
"""

NATIONAL_POSTERIOR_WITH_BIAS = f"""
WITH widened AS (
  SELECT contest_id, avg, sqrt(se * se + {_f(0.025 * 0.025)}) AS sigma
  FROM ({POOLED_NATIONAL_ESTIMATE}) WHERE se IS NOT NULL
),
{_posterior('widened', 'avg', 'sigma', 0.035,
            'contest_id, avg, sigma, b, posterior_mean, posterior_se, credible_lower, '
            'credible_upper, p_lead')}
"""


# --------------------------------------------------------------------------
# States


STATE_ESTIMATES = f"""
WITH {_CUR}, {_CO},
per_state AS (
  SELECT contest_id, state, avg(spread) AS avg, stddev_samp(spread) AS sd, count(*) AS n
  FROM cp
  WHERE spread IS NOT NULL AND state <> 'U.S.' AND NOT contains(state, 'CD')
    AND {GOOD} AND {FINAL_WEEK}
  GROUP BY contest_id, state
)
SELECT s.contest_id, s.state, s.avg, s.sd, s.n,
       coalesce(s.sd, median(s.sd) OVER (PARTITION BY s.contest_id)) AS sd_filled,
       co.weight
FROM per_state s LEFT JOIN co USING (contest_id, state)
"""


def _state_posterior(sigma: str, scale: str) -> str:
    tau2 = _f(0.02 * 0.02)
    return f"""
WITH est AS ({STATE_ESTIMATES}),
s1 AS (SELECT *, {sigma} AS sigma FROM est),
s2 AS (
  SELECT *, sigma * sigma / ({scale} * {scale} + {tau2}) AS b,
         CASE WHEN sigma * sigma = 0 THEN 0.0e0
              ELSE sqrt(1.0e0 / (1.0e0 / (sigma * sigma) + 1.0e0 / {tau2})) END AS posterior_se
  FROM s1
),
s3 AS (SELECT *, b * 0.0e0 + (1.0e0 - b) * avg AS posterior_mean FROM s2)
"""


_SIGMA = "sd_filled / sqrt(CAST(n AS DOUBLE))"
_SIGMA_BIAS = f"sqrt(sd_filled * sd_filled / CAST(n AS DOUBLE) + {_f(0.03 * 0.03)})"
_STATE_POSTERIOR_COLUMNS = (
    "contest_id, state, avg, n, weight, sigma, b, posterior_mean, posterior_se, "
    f"{_prob_above_zero('posterior_mean', 'posterior_se')} AS p_carry"
)

STATE_POSTERIORS = _state_posterior(_SIGMA, "sigma") + f"SELECT {_STATE_POSTERIOR_COLUMNS} FROM s3"

STATE_POSTERIORS_WITH_BIAS = (
    _state_posterior(_SIGMA_BIAS, "sigma") + f"SELECT {_STATE_POSTERIOR_COLUMNS} FROM s3"
)

STATE_POSTERIORS_SD_WEIGHT = _state_posterior(_SIGMA, "sd_filled") + """
SELECT contest_id, state, avg, n, b, posterior_mean, posterior_se,
       CAST(row_number() OVER (PARTITION BY contest_id
                               ORDER BY abs(posterior_mean) ASC NULLS LAST, state) AS INTEGER) AS rank
FROM s3
"""

UNPOLLED_STATES = f"""
WITH {_CO}
SELECT co.contest_id, co.state, co.weight FROM co
WHERE NOT EXISTS (
  SELECT 1 FROM ({STATE_ESTIMATES}) e WHERE e.contest_id = co.contest_id AND e.state = co.state
)
"""

CLOSEST_STATES = f"""
SELECT contest_id, state, avg, sd, n,
       CAST(row_number() OVER (PARTITION BY contest_id ORDER BY abs(avg) ASC NULLS LAST, state)
            AS INTEGER) AS rank
FROM ({STATE_ESTIMATES})
"""


# --------------------------------------------------------------------------
# Poll intervals and backtests


POLL_INTERVALS = f"""
WITH {_CUR},
base AS (
  SELECT *, (spread + 1.0e0) / 2.0e0 AS p FROM cp
  WHERE state <> 'U.S.' AND state IS NOT NULL AND spread IS NOT NULL AND samplesize > 0
    AND {FINAL_WEEK}
),
se AS (
  SELECT *, CASE WHEN p * (1.0e0 - p) >= 0
                 THEN 2.0e0 * sqrt(p * (1.0e0 - p) / CAST(samplesize AS DOUBLE)) END AS se
  FROM base
)
SELECT poll_id, contest_id, state, startdate, enddate, pollster, grade, spread, se,
       spread - {Z} * se AS lower, spread + {Z} * se AS upper
FROM se
"""

# Every scored poll with the columns the backtests need.
_SCORED = f"""
scored AS (
  SELECT i.*, co.actual_spread, i.spread - co.actual_spread AS error,
         (i.lower <= co.actual_spread AND co.actual_spread <= i.upper) AS hit,
         sign(i.spread) = sign(co.actual_spread) AS sign_hit
  FROM ({POLL_INTERVALS}) i LEFT JOIN co USING (contest_id, state)
)"""

POLL_OUTCOME_ERRORS = f"""
WITH {_CO}, {_SCORED}
SELECT poll_id, contest_id, state, pollster, grade, spread, lower, upper, actual_spread,
       error, hit, sign_hit
FROM scored
"""

INTERVAL_COVERAGE = f"""
WITH {_CO}, {_SCORED}
SELECT contest_id, count(hit) AS n, count(*) - count(hit) AS n_missing,
       avg(CAST(hit AS DOUBLE)) AS coverage
FROM scored GROUP BY contest_id
"""

POLL_BACKTEST = f"""
WITH {_CO}, {_SCORED}
SELECT contest_id, count(*) AS n_polls,
       count(*) FILTER (WHERE actual_spread IS NULL) AS n_missing,
       avg(CASE WHEN actual_spread IS NOT NULL THEN CAST(coalesce(hit, false) AS DOUBLE) END)
         AS coverage,
       avg(CASE WHEN actual_spread IS NOT NULL THEN CAST(coalesce(sign_hit, false) AS DOUBLE) END)
         AS sign_hit_rate,
       median(CASE WHEN actual_spread IS NOT NULL THEN error END) AS median_error
FROM scored GROUP BY contest_id
"""

COVERAGE_BY_POLLSTER = f"""
WITH {_CO}, {_SCORED},
agg AS (
  SELECT contest_id, pollster, count(*) AS n, avg(CAST(hit AS DOUBLE)) AS coverage,
         arg_min_null(grade, poll_id) AS grade
  FROM scored WHERE hit IS NOT NULL
  GROUP BY contest_id, pollster HAVING count(*) >= 5
)
SELECT contest_id, pollster, n, coverage, grade,
       CAST(row_number() OVER (PARTITION BY contest_id ORDER BY coverage DESC NULLS LAST, pollster)
            AS INTEGER) AS rank
FROM agg
"""

TOP_POLLSTERS_BY_COVERAGE = f"SELECT * FROM ({COVERAGE_BY_POLLSTER}) WHERE rank <= 6"

COVERAGE_BY_STATE = f"""
WITH {_CO}, {_SCORED},
agg AS (
  SELECT contest_id, state, count(*) AS n, avg(CAST(hit AS DOUBLE)) AS coverage
  FROM scored WHERE hit IS NOT NULL
  GROUP BY contest_id, state HAVING count(*) >= 5
)
SELECT contest_id, state, n, coverage,
       CAST(row_number() OVER (PARTITION BY contest_id ORDER BY coverage DESC NULLS LAST, state)
            AS INTEGER) AS rank
FROM agg
"""

SIGN_HIT_RATE_BY_STATE = f"""
WITH {_CO}, {_SCORED},
agg AS (
  SELECT contest_id, state, count(*) AS n, avg(CAST(sign_hit AS DOUBLE)) AS sign_hit_rate
  FROM scored WHERE sign_hit IS NOT NULL
  GROUP BY contest_id, state HAVING count(*) >= 5
)
SELECT contest_id, state, n, sign_hit_rate,
       CAST(row_number() OVER (PARTITION BY contest_id ORDER BY sign_hit_rate ASC NULLS LAST, state)
            AS INTEGER) AS position
FROM agg
"""

MEDIAN_ERROR = f"""
WITH {_CO}, {_SCORED}
SELECT contest_id, count(error) AS n, count(*) - count(error) AS n_missing,
       median(error) AS median_error
FROM scored GROUP BY contest_id
"""


def _error_boxes(min_n: int) -> str:
    return f"""
WITH {_CO}, {_SCORED},
rows_ AS (SELECT contest_id, state, error FROM scored WHERE error IS NOT NULL AND {GOOD}),
q AS (
  SELECT contest_id, state, count(*) AS n, avg(error) AS mean_error,
         quantile_cont(error, 0.25) AS q1, quantile_cont(error, 0.5) AS median,
         quantile_cont(error, 0.75) AS q3
  FROM rows_ GROUP BY contest_id, state HAVING count(*) >= {min_n}
),
f AS (
  SELECT *, q1 - 1.5e0 * (q3 - q1) AS lo_f, q3 + 1.5e0 * (q3 - q1) AS hi_f FROM q
),
t AS (
  SELECT f.contest_id, f.state,
         min(r.error) FILTER (WHERE r.error >= f.lo_f AND r.error <= f.hi_f) AS min_in,
         max(r.error) FILTER (WHERE r.error >= f.lo_f AND r.error <= f.hi_f) AS max_in,
         count(*) FILTER (WHERE r.error < f.lo_f OR r.error > f.hi_f) AS n_outliers
  FROM f JOIN rows_ r USING (contest_id, state)
  GROUP BY f.contest_id, f.state
)
SELECT f.contest_id, f.state, f.n, f.mean_error, f.q1, f.median, f.q3,
       least(coalesce(t.min_in, f.q1), f.q1) AS whisker_low,
       greatest(coalesce(t.max_in, f.q3), f.q3) AS whisker_high,
       t.n_outliers,
       CAST(row_number() OVER (PARTITION BY f.contest_id ORDER BY f.mean_error ASC NULLS LAST, f.state)
            AS INTEGER) AS position
FROM f JOIN t USING (contest_id, state)
"""


ERROR_BOX_BY_STATE = _error_boxes(1)
ERROR_BOX_BY_STATE_MIN5 = _error_boxes(5)

LATEST_SCORED_POLLS = f"""
WITH {_CO}, {_SCORED},
tail_ AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY contest_id ORDER BY enddate DESC, poll_id DESC) <= 6
)
SELECT contest_id,
       CAST(row_number() OVER (PARTITION BY contest_id ORDER BY enddate, poll_id) AS INTEGER) AS pos,
       poll_id, enddate, state, spread, actual_spread, error, sign_hit
FROM tail_
"""

COVERAGE_BY_GRADE = f"""
WITH {_CO}, {_SCORED}
SELECT grade, count(*) AS n, avg(CAST(hit AS DOUBLE)) AS coverage,
       avg(CAST(sign_hit AS DOUBLE)) AS sign_hit_rate, avg(error) AS mean_error,
       avg(abs(error)) AS mean_abs_error
FROM scored WHERE error IS NOT NULL GROUP BY grade
"""

POLLSTER_SCORECARD = f"""
WITH {_CO}, {_SCORED},
agg AS (
  SELECT i.pollster_id, count(*) AS n, count(DISTINCT contest_id) AS n_contests,
         avg(CAST(hit AS DOUBLE)) AS coverage, avg(CAST(sign_hit AS DOUBLE)) AS sign_hit_rate,
         avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error
  FROM scored s JOIN (
    SELECT poll_id, pollster_id FROM polls
    QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY version DESC) = 1
  ) i USING (poll_id)
  WHERE error IS NOT NULL
  GROUP BY i.pollster_id HAVING count(*) >= 5
)
SELECT a.pollster_id, p.name, p.grade, a.n, a.n_contests, a.coverage, a.sign_hit_rate,
       a.mean_error, a.mean_abs_error,
       CAST(row_number() OVER (ORDER BY a.coverage DESC NULLS LAST, a.pollster_id) AS INTEGER) AS rank
FROM agg a LEFT JOIN pollsters p USING (pollster_id)
"""

ERROR_BY_REGION = f"""
WITH {_CO}, {_SCORED}
SELECT s.contest_id, u.region, count(*) AS n, avg(s.error) AS mean_error,
       median(s.error) AS median_error, avg(CAST(s.error > 0 AS DOUBLE)) AS share_a_overrated
FROM scored s JOIN units u USING (state)
WHERE s.error IS NOT NULL AND u.region IS NOT NULL
GROUP BY s.contest_id, u.region
"""

FORECAST_SCORECARD = f"""
WITH {_CO},
votes AS (
  SELECT contest_id, CAST(sum(votes_a) AS BIGINT) AS votes_a_total,
         CAST(sum(votes_b) AS BIGINT) AS votes_b_total
  FROM co WHERE NOT contains(state, 'CD') GROUP BY contest_id
),
scored AS (
  SELECT n.contest_id, n.p_lead, v.votes_a_total, v.votes_b_total,
         CASE WHEN v.votes_a_total > v.votes_b_total THEN true
              WHEN v.votes_a_total < v.votes_b_total THEN false END AS a_won
  FROM ({NATIONAL_LEAD_PROBABILITY}) n JOIN votes v USING (contest_id)
  WHERE n.p_lead IS NOT NULL
)
SELECT *, CASE WHEN a_won THEN pow(p_lead - 1.0e0, 2) WHEN NOT a_won THEN pow(p_lead, 2) END AS brier
FROM scored
"""


# --------------------------------------------------------------------------
# Per-source national checks


_NATIONAL = f"""
nat AS (
  SELECT *, {SPREAD} AS spread FROM polls
  QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY version DESC) = 1
),
nat2 AS (SELECT * FROM nat WHERE state = 'U.S.' AND spread IS NOT NULL)"""

NATIONAL_POLL_SUMMARY_BY_POLLSTER = f"""
WITH {_NATIONAL}
SELECT contest_id, pollster_id, count(*) AS n, avg(spread) AS mean_spread,
       stddev_samp(spread) AS sd_spread, min(samplesize) AS min_samplesize,
       avg(spread) < 0 AS negative_mean
FROM nat2 GROUP BY contest_id, pollster_id
"""

POLLSTER_DISPERSION_CHECK = f"""
WITH {_NATIONAL},
agg AS (
  SELECT contest_id, pollster_id, count(*) AS n, avg(spread) AS m,
         stddev_samp(spread) AS empirical, CAST(min(samplesize) AS DOUBLE) AS smin
  FROM nat2 WHERE samplesize > 0 GROUP BY contest_id, pollster_id HAVING count(*) >= 2
),
q AS (SELECT *, (m + 1.0e0) / 2.0e0 AS q FROM agg)
SELECT contest_id, pollster_id, n, m AS mean_spread, empirical,
       CASE WHEN m * (1.0e0 - m) >= 0 AND smin > 0 THEN 2.0e0 * sqrt(m * (1.0e0 - m) / smin) END
         AS theoretical,
       CASE WHEN q * (1.0e0 - q) >= 0 AND smin > 0 THEN 2.0e0 * sqrt(q * (1.0e0 - q) / smin) END
         AS theoretical_binomial
FROM q
"""

POLLSTER_SPREAD_HISTOGRAM = f"""
WITH {_NATIONAL},
binned AS (
  SELECT contest_id, pollster_id,
         CAST(ceil((spread - 0.01e0 / 2.0e0) / 0.01e0 - 1.0e-8) AS BIGINT) AS bin
  FROM nat2
),
counts AS (SELECT contest_id, pollster_id, bin, count(*) AS c FROM binned GROUP BY ALL),
grid AS (
  SELECT contest_id, pollster_id, unnest(generate_series(min(bin), max(bin))) AS bin
  FROM counts GROUP BY contest_id, pollster_id
)
SELECT g.contest_id, g.pollster_id, g.bin, CAST(g.bin AS DOUBLE) * 0.01e0 AS center,
       CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c USING (contest_id, pollster_id, bin)
"""


# --------------------------------------------------------------------------
# Summer national polls


ACTIVE_NATIONAL_POLLSTERS = f"""
WITH {_CUR}
SELECT poll_id, contest_id, pollster, enddate, spread, group_n
FROM (
  SELECT *, count(*) OVER (PARTITION BY contest_id, pollster) AS group_n
  FROM cp WHERE state = 'U.S.' AND {SUMMER}
)
WHERE group_n >= 10
"""

CANDIDATE_SHARES_LONG = f"""
WITH {_CUR},
s AS (SELECT * FROM cp WHERE state = 'U.S.' AND {SUMMER})
SELECT poll_id, contest_id, pollster, enddate, 'b' AS candidate, CAST(1 AS INTEGER) AS level,
       share_b AS percentage FROM s
UNION ALL
SELECT poll_id, contest_id, pollster, enddate, 'a' AS candidate, CAST(2 AS INTEGER) AS level,
       share_a AS percentage FROM s
"""

UNIT_POLL_COVERAGE = f"""
WITH {_CUR},
counts AS (
  SELECT contest_id, state, count(*) AS n_polls, count(DISTINCT pollster_id) AS n_pollsters
  FROM cp WHERE spread IS NOT NULL AND {GOOD} AND {FINAL_WEEK}
  GROUP BY contest_id, state
)
SELECT c.contest_id, u.state, u.kind, u.region,
       CAST(coalesce(k.n_polls, 0) AS BIGINT) AS n_polls,
       CAST(coalesce(k.n_pollsters, 0) AS BIGINT) AS n_pollsters
FROM contests c CROSS JOIN units u
LEFT JOIN counts k ON k.contest_id = c.contest_id AND k.state = u.state
"""


# --------------------------------------------------------------------------
# Feeds


POLLSTER_HOUSE_EFFECTS = f"""
WITH {_CUR},
src AS (
  SELECT contest_id, state, CAST(floor((election_date - enddate) / 7.0e0) AS BIGINT) AS week,
         pollster_id, count(*) AS n, sum(spread) AS s
  FROM cp WHERE spread IS NOT NULL AND state IS NOT NULL AND pollster_id IS NOT NULL
  GROUP BY ALL
),
cell AS (SELECT contest_id, state, week, sum(n) AS cn, sum(s) AS cs FROM src GROUP BY ALL),
d AS (
  SELECT contest_id, pollster_id, CAST(n AS DOUBLE) AS w, s / n - (cs - s) / (cn - n) AS d
  FROM src JOIN cell USING (contest_id, state, week) WHERE cn - n > 0
),
g AS (
  SELECT contest_id, pollster_id, count(*) AS n_cells, CAST(sum(w) AS BIGINT) AS n_rows,
         sum(w * d) / sum(w) AS house_effect, sum(w * d * d) AS sdd, sum(w) AS sw
  FROM d GROUP BY ALL
)
SELECT contest_id, pollster_id, n_cells, n_rows, house_effect,
       CASE WHEN n_cells > 1
            THEN sqrt(greatest(sdd / sw - house_effect * house_effect, 0.0e0) / (n_cells - 1))
       END AS se
FROM g
"""

POLLSTER_HOUSE_EFFECTS_OVERALL = f"""
WITH per_contest AS ({POLLSTER_HOUSE_EFFECTS}),
pooled AS (
  SELECT pollster_id, count(*) AS n_contests, CAST(sum(n_rows) AS BIGINT) AS n_rows,
         sum(CAST(n_rows AS DOUBLE) * house_effect) / CAST(sum(n_rows) AS DOUBLE) AS house_effect,
         stddev_samp(house_effect) AS sd_between_contests
  FROM per_contest GROUP BY pollster_id
)
SELECT p.pollster_id, s.name, p.n_contests, p.n_rows, p.house_effect, p.sd_between_contests
FROM pooled p LEFT JOIN pollsters s USING (pollster_id)
"""

_VALID = """
  state IS NOT NULL AND share_a IS NOT NULL AND share_b IS NOT NULL
  AND samplesize IS NOT NULL AND samplesize > 0
  AND NOT coalesce(startdate > enddate, false)
  AND share_a >= 0 AND share_a <= 100 AND share_b >= 0 AND share_b <= 100
  AND share_a + share_b <= 100
"""

INGEST_POLL_RELEASES = f"""
SELECT poll_id, version, contest_id, pollster_id, pollster, grade, state, startdate, enddate,
       published_at, population, samplesize, share_a, share_b, share_c, adj_a, adj_b, url, notes,
       {SPREAD} AS spread
FROM polls
WHERE {_VALID}
QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY version DESC, published_at DESC) = 1
"""

CURRENT_OUTCOMES = f"""
WITH {_CO}
SELECT contest_id, state, weight, votes_a, votes_b, votes_other, actual_a, actual_b,
       certified_at, actual_spread
FROM co
"""

_FOLD = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

VALIDATE_FUNDING_ROUNDS = f"""
SELECT round_id, funder, year, {_FOLD.format('discipline')} AS discipline_key,
       NOT (applications_a IS NULL OR applications_b IS NULL OR awards_a IS NULL
            OR awards_b IS NULL
            OR coalesce(applications_a < 0, false) OR coalesce(applications_b < 0, false)
            OR coalesce(awards_a < 0, false) OR coalesce(awards_b < 0, false)
            OR coalesce(awards_a > applications_a, false)
            OR coalesce(awards_b > applications_b, false)) AS valid,
       CASE WHEN applications_total IS NULL AND awards_total IS NULL THEN NULL
            ELSE (applications_total IS NOT NULL
                  AND applications_total IS DISTINCT FROM applications_a + applications_b)
              OR (awards_total IS NOT NULL
                  AND awards_total IS DISTINCT FROM awards_a + awards_b) END AS total_mismatch
FROM funding_rounds
"""

NORMALIZE_POLLSTER_NAMES = f"""
WITH v AS (
  SELECT pollster_id, pollster AS reported, count(*) AS n_rows FROM polls GROUP BY ALL
)
SELECT v.pollster_id, v.reported, p.name AS canonical, v.n_rows,
       CASE WHEN p.name IS NOT NULL
            THEN {_FOLD.format('v.reported')} = {_FOLD.format('p.name')} END AS same_when_folded
FROM v LEFT JOIN pollsters p USING (pollster_id)
WHERE v.reported IS DISTINCT FROM p.name
"""

POLL_VALIDATION_SUMMARY = """
SELECT contest_id, count(*) AS n_rows,
       count(*) - count(DISTINCT (poll_id, version)) AS n_exact_repeats,
       count(*) FILTER (WHERE version > 1) AS n_revisions,
       count(*) FILTER (WHERE state IS NULL) AS n_null_state,
       count(*) FILTER (WHERE share_a IS NULL OR share_b IS NULL) AS n_null_share,
       count(*) FILTER (WHERE samplesize IS NULL OR samplesize <= 0) AS n_bad_samplesize,
       count(*) FILTER (WHERE startdate > enddate) AS n_bad_dates,
       count(*) FILTER (WHERE share_a < 0 OR share_a > 100 OR share_b < 0 OR share_b > 100
                         OR share_a + share_b > 100) AS n_bad_shares
FROM polls GROUP BY contest_id
"""

POLL_REVISION_CHANGES = f"""
WITH r AS (
  SELECT *, {SPREAD} AS spread FROM polls
  QUALIFY row_number() OVER (PARTITION BY poll_id, version) = 1
),
g AS (
  SELECT poll_id, arg_min_null(contest_id, version) AS contest_id, count(*) AS n_versions,
         min(version) AS first_version, max(version) AS latest_version,
         arg_min_null(spread, version) AS spread_first, arg_max_null(spread, version) AS spread_latest,
         arg_min_null(samplesize, version) AS samplesize_first,
         arg_max_null(samplesize, version) AS samplesize_latest,
         arg_min_null(epoch_us(published_at), version) AS p0,
         arg_max_null(epoch_us(published_at), version) AS p1
  FROM r GROUP BY poll_id HAVING count(*) > 1
)
SELECT poll_id, contest_id, n_versions, first_version, latest_version, spread_first,
       spread_latest, spread_latest - spread_first AS spread_change, samplesize_first,
       samplesize_latest, CAST(floor((p1 - p0) / 86400000000) AS BIGINT) AS days_to_revise
FROM g
"""

# --------------------------------------------------------------------------
# Grant rounds


_COMPLETE = (
    "applications_a IS NOT NULL AND applications_b IS NOT NULL AND awards_a IS NOT NULL "
    "AND awards_b IS NOT NULL"
)


def _totals(by: str, where: str = "") -> str:
    keys = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return f"""
totals AS (
  SELECT {keys}
         count(*) FILTER (WHERE {_COMPLETE}) AS n_rounds,
         count(*) FILTER (WHERE NOT ({_COMPLETE})) AS n_skipped,
         CAST(sum(awards_a) FILTER (WHERE {_COMPLETE}) AS BIGINT) AS yes_a,
         CAST(sum(applications_a) FILTER (WHERE {_COMPLETE}) AS BIGINT)
           - CAST(sum(awards_a) FILTER (WHERE {_COMPLETE}) AS BIGINT) AS no_a,
         CAST(sum(awards_b) FILTER (WHERE {_COMPLETE}) AS BIGINT) AS yes_b,
         CAST(sum(applications_b) FILTER (WHERE {_COMPLETE}) AS BIGINT)
           - CAST(sum(awards_b) FILTER (WHERE {_COMPLETE}) AS BIGINT) AS no_b
  FROM {where or 'funding_rounds'} {group}
),
d AS (
  SELECT *, CAST(yes_a AS DOUBLE) AS a, CAST(no_a AS DOUBLE) AS b,
         CAST(yes_b AS DOUBLE) AS c, CAST(no_b AS DOUBLE) AS d_ FROM totals
),
tested AS (
  SELECT *, a / nullif(a + b, 0) AS rate_a, c / nullif(c + d_, 0) AS rate_b,
         (a + c) / nullif(a + b + c + d_, 0) AS pooled_rate,
         a / nullif(b, 0) AS odds_a, c / nullif(d_, 0) AS odds_b,
         CASE WHEN (a + b) * (c + d_) * (a + c) * (b + d_) > 0
              THEN (a + b + c + d_) * pow(greatest(0.0e0, abs(a * d_ - b * c) - (a + b + c + d_) / 2.0e0), 2)
                   / ((a + b) * (c + d_) * (a + c) * (b + d_)) END AS chi2,
         CASE WHEN a + b + c + d_ > 0
              THEN least((a + b) * (a + c), (a + b) * (b + d_), (c + d_) * (a + c), (c + d_) * (b + d_))
                   / (a + b + c + d_) END AS min_expected
  FROM d
),
final AS (
  SELECT *, odds_a / nullif(odds_b, 0) AS odds_ratio, CAST(1 AS INTEGER) AS dof,
         2.0e0 * {normal_tail_sql('sqrt(chi2)')} AS p_value
  FROM tested
)"""


FUNDING_COLUMN_SUMS = """
SELECT CAST(sum(applications_total) AS BIGINT) AS applications_total,
       CAST(sum(applications_a) AS BIGINT) AS applications_a,
       CAST(sum(applications_b) AS BIGINT) AS applications_b,
       CAST(sum(awards_total) AS BIGINT) AS awards_total,
       CAST(sum(awards_a) AS BIGINT) AS awards_a,
       CAST(sum(awards_b) AS BIGINT) AS awards_b
FROM funding_rounds
"""

FUNDING_TOTALS = f"WITH {_totals('funder')} SELECT funder, n_rounds, n_skipped, yes_a, no_a, yes_b, no_b FROM final"
FUNDING_GROUP_RATES = f"WITH {_totals('funder')} SELECT funder, rate_a, rate_b FROM final"
FUNDING_POOLED_RATE = f"WITH {_totals('funder')} SELECT funder, pooled_rate FROM final"
FUNDING_CHI_SQUARED = (
    f"WITH {_totals('funder')} SELECT funder, chi2, dof, p_value, min_expected FROM final"
)
FUNDING_ODDS_RATIO = f"WITH {_totals('funder')} SELECT funder, odds_a, odds_b, odds_ratio FROM final"

FUNDING_CONTINGENCY_TABLE = f"""
WITH {_totals('funder')}
SELECT funder, 'no' AS awarded, no_a AS group_a, no_b AS group_b FROM final
UNION ALL
SELECT funder, 'yes' AS awarded, yes_a AS group_a, yes_b AS group_b FROM final
"""

FUNDING_EXPECTED_COUNTS = f"""
WITH {_totals('funder')}
SELECT funder, 'no' AS awarded, (a + b) * (1.0e0 - pooled_rate) AS group_a,
       (c + d_) * (1.0e0 - pooled_rate) AS group_b FROM final
UNION ALL
SELECT funder, 'yes' AS awarded, (a + b) * pooled_rate AS group_a,
       (c + d_) * pooled_rate AS group_b FROM final
"""

_SCALED = """(
  SELECT funder, awards_a * 10 AS awards_a, applications_a * 10 AS applications_a,
         awards_b * 10 AS awards_b, applications_b * 10 AS applications_b
  FROM funding_rounds
)"""

FUNDING_CHI_SQUARED_SCALED = (
    f"WITH {_totals('funder', _SCALED)} SELECT funder, chi2, dof, p_value, odds_ratio FROM final"
)

_TEST_COLUMNS = "yes_a, no_a, yes_b, no_b, rate_a, rate_b, chi2, p_value, odds_ratio"

FUNDING_ASSOCIATION_TEST = f"""
WITH {_totals('')}
SELECT yes_a, no_a, yes_b, no_b, rate_a, rate_b, pooled_rate, chi2, p_value, odds_ratio FROM final
"""

FUNDING_ASSOCIATION_BY_DISCIPLINE = f"""
WITH {_totals('discipline_key', f"(SELECT *, {_FOLD.format('discipline')} AS discipline_key FROM funding_rounds WHERE {_COMPLETE})")}
SELECT discipline_key, {_TEST_COLUMNS} FROM final
"""

FUNDING_ASSOCIATION_BY_FUNDER_YEAR = f"""
WITH {_totals('funder, year', f'(SELECT * FROM funding_rounds WHERE {_COMPLETE})')}
SELECT funder, year, {_TEST_COLUMNS} FROM final
"""


# --------------------------------------------------------------------------
# Forecasts over time and past errors


# The definition day by day: for every contest and day, pick the known releases anew.
NATIONAL_FORECAST_HISTORY = f"""
WITH days AS (
  SELECT contest_id, CAST(unnest(generate_series(CAST(election_date - 130 AS TIMESTAMP),
                                                 CAST(election_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM contests
),
national AS (SELECT DISTINCT poll_id FROM polls WHERE state = 'U.S.'),
known AS (
  SELECT d.day, p.*, {SPREAD} AS spread
  FROM polls p JOIN national USING (poll_id) JOIN days d USING (contest_id)
  WHERE CAST(p.published_at AS DATE) <= d.day
  QUALIFY row_number() OVER (PARTITION BY poll_id, day ORDER BY version DESC) = 1
),
latest AS (
  SELECT * FROM known
  WHERE state = 'U.S.' AND {GOOD} AND spread IS NOT NULL AND enddate >= day - 8
  QUALIFY enddate = max(enddate) OVER (PARTITION BY contest_id, day, pollster)
),
pooled AS (
  SELECT contest_id, day, count(*) AS n, avg(spread) AS avg,
         stddev_samp(spread) / sqrt(CAST(count(*) AS DOUBLE)) AS se
  FROM latest GROUP BY contest_id, day
),
{_posterior('pooled', 'avg', 'se', 0.035,
            'contest_id, day, n, avg, se, posterior_mean, posterior_se, p_lead')}
"""

NON_OVERLAPPING_POLLS = f"""
WITH RECURSIVE {_CUR},
fielded AS (
  SELECT poll_id, contest_id, state, pollster_id, startdate, enddate FROM cur
  WHERE state IS NOT NULL AND startdate <= enddate
),
kept AS (
  SELECT * FROM fielded
  QUALIFY row_number() OVER (PARTITION BY contest_id, state, pollster_id
                             ORDER BY enddate DESC, startdate DESC, poll_id DESC) = 1
  UNION ALL
  SELECT * FROM (
    SELECT f.* FROM kept k JOIN fielded f USING (contest_id, state, pollster_id)
    WHERE f.enddate < k.startdate
    QUALIFY row_number() OVER (PARTITION BY contest_id, state, pollster_id
                               ORDER BY f.enddate DESC, f.startdate DESC, f.poll_id DESC) = 1
  )
)
SELECT *, poll_id IN (SELECT poll_id FROM kept) AS kept FROM fielded
"""

# Every poll of the average is compared with every earlier scored poll of its source.
HOUSE_CORRECTED_STATE_AVERAGES = f"""
WITH {_CUR}, {_CO}, {_SCORED},
past AS (
  SELECT cur.pollster_id, s.contest_id, s.error, co.certified_at
  FROM scored s JOIN cur USING (poll_id) JOIN co ON co.contest_id = s.contest_id AND co.state = s.state
  WHERE s.error IS NOT NULL
),
used AS (
  SELECT * FROM cp
  WHERE spread IS NOT NULL AND state <> 'U.S.' AND NOT contains(state, 'CD') AND {GOOD} AND {FINAL_WEEK}
),
bias AS (
  SELECT u.pollster_id, u.contest_id, avg(p.error) AS bias
  FROM (SELECT DISTINCT pollster_id, contest_id, election_date FROM used) u
  JOIN past p ON p.pollster_id = u.pollster_id AND p.contest_id <> u.contest_id
    AND p.certified_at < CAST(u.election_date AS TIMESTAMPTZ)
  GROUP BY u.pollster_id, u.contest_id HAVING count(*) >= 5
),
averages AS (
  SELECT contest_id, state, count(*) AS n, count(bias) AS n_corrected, avg(spread) AS avg,
         avg(spread - coalesce(bias, 0.0e0)) AS corrected_avg
  FROM used LEFT JOIN bias USING (contest_id, pollster_id)
  GROUP BY contest_id, state
)
SELECT a.*, co.actual_spread FROM averages a LEFT JOIN co USING (contest_id, state)
"""

POLLING_ERROR_COMPONENTS = f"""
WITH {_CO}, {_SCORED},
e AS (SELECT office, contest_id, state, error FROM scored JOIN contests USING (contest_id) WHERE error IS NOT NULL),
m AS (
  SELECT *, avg(error) OVER (PARTITION BY contest_id, state) AS ms,
         avg(error) OVER (PARTITION BY contest_id) AS mc, avg(error) OVER (PARTITION BY office) AS m,
         CAST(count(*) OVER (PARTITION BY contest_id, state) AS DOUBLE) AS ns,
         CAST(count(*) OVER (PARTITION BY contest_id) AS DOUBLE) AS nc
  FROM e
),
sums AS (
  SELECT office, count(*) AS n, count(DISTINCT (contest_id, state)) AS s, count(DISTINCT contest_id) AS c,
         avg(error) AS mean_error, sum((error - ms) ** 2) AS ss1, sum((ms - mc) ** 2) AS ss2,
         sum((mc - m) ** 2) AS ss3, sum(ns / nc) AS q, sum(ns) AS s2, sum(nc) AS c2
  FROM m GROUP BY office
),
v1 AS (
  SELECT *, CASE WHEN n > s THEN ss1 / (n - s) END AS m1, CASE WHEN s > c THEN ss2 / (s - c) END AS m2,
         CASE WHEN c > 1 THEN ss3 / (c - 1) END AS m3
  FROM sums
),
v2 AS (SELECT *, CASE WHEN s > c THEN (m2 - m1) * (s - c) / (n - q) END AS vs FROM v1),
v3 AS (
  SELECT *, CASE WHEN c > 1 THEN (m3 - m1 - vs * (q - s2 / n) / (c - 1)) * (c - 1) / (n - c2 / n) END AS vc
  FROM v2
)
SELECT office, n AS n_polls, s AS n_pairs, c AS n_contests, mean_error, sqrt(m1) AS sd_poll,
       CASE WHEN vs IS NOT NULL THEN sqrt(greatest(vs, 0.0e0)) END AS sd_state,
       CASE WHEN vc IS NOT NULL THEN sqrt(greatest(vc, 0.0e0)) END AS sd_contest
FROM v3
"""

STATE_ERROR_CORRELATIONS = f"""
WITH {_CO}, {_SCORED},
s AS (SELECT contest_id, state, avg(error) AS e FROM scored WHERE error IS NOT NULL GROUP BY contest_id, state)
SELECT a.state AS state_1, b.state AS state_2, count(*) AS n_contests, avg(a.e) AS mean_error_1,
       avg(b.e) AS mean_error_2,
       CASE WHEN min(a.e) < max(a.e) AND min(b.e) < max(b.e) THEN corr(a.e, b.e) END AS correlation
FROM s a JOIN s b ON a.contest_id = b.contest_id AND a.state < b.state
GROUP BY a.state, b.state HAVING count(*) >= 2
"""


def _setting_posterior(tau: float, bias: float, days: int, good: bool) -> str:
    """The state posteriors under one setting, with its values beside them."""
    tau2 = _f(tau * tau)
    return f"""
SELECT {_f(tau)} AS tau, {_f(bias)} AS bias_sd, {days} AS days, {str(good).upper()} AS good_only, contest_id, state,
       posterior_mean, posterior_se, {_prob_above_zero('posterior_mean', 'posterior_se')} AS p_carry
FROM (
  SELECT *, (1.0e0 - sigma * sigma / (sigma * sigma + {tau2})) * avg AS posterior_mean,
         sigma * {_f(tau)} / sqrt(sigma * sigma + {tau2}) AS posterior_se
  FROM (
    SELECT *, sqrt(coalesce(sd, median(sd) OVER (PARTITION BY contest_id)) ** 2 / n + {_f(bias * bias)}) AS sigma
    FROM (
      SELECT contest_id, state, avg(spread) AS avg, stddev_samp(spread) AS sd, count(*) AS n
      FROM cp
      WHERE spread IS NOT NULL AND state <> 'U.S.' AND NOT contains(state, 'CD')
        AND enddate >= election_date - {days} AND ({GOOD if good else 'TRUE'})
      GROUP BY contest_id, state
    )
  )
)"""


_EVERY_SETTING = " UNION ALL ".join(
    _setting_posterior(tau, bias, days, good)
    for tau in (0.02, 0.035)
    for bias in (0.0, 0.025, 0.03)
    for days in (8, 130)
    for good in (False, True)
)

BACKTEST_FORECAST_SETTINGS = f"""
WITH {_CUR}, {_CO},
posteriors AS ({_EVERY_SETTING}),
cases AS (
  SELECT p.*, actual_spread, CASE WHEN actual_a > actual_b THEN 1.0e0 ELSE 0.0e0 END AS won
  FROM posteriors p JOIN co USING (contest_id, state)
  WHERE actual_a <> actual_b AND p_carry IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY contest_id, state) = 24
),
scores AS (
  SELECT tau, bias_sd, days, good_only, count(won) AS n_scored, avg((p_carry - won) ** 2) AS brier,
         avg(CASE WHEN actual_spread BETWEEN posterior_mean - 1.96e0 * posterior_se
                                     AND posterior_mean + 1.96e0 * posterior_se THEN 1.0e0 ELSE 0.0e0 END) AS coverage
  FROM (SELECT DISTINCT tau, bias_sd, days, good_only FROM posteriors)
  LEFT JOIN cases USING (tau, bias_sd, days, good_only)
  GROUP BY tau, bias_sd, days, good_only
)
SELECT tau, bias_sd, days, good_only, n_scored, CASE WHEN n_scored > 0 THEN brier END AS brier,
       CASE WHEN n_scored > 0 THEN coverage END AS coverage,
       CAST(row_number() OVER (ORDER BY brier, tau, bias_sd, days, good_only) AS INTEGER) AS rank
FROM scores
"""


_VALID_ROUNDS = f"""(
  SELECT r.*, c.discipline_key
  FROM funding_rounds r JOIN ({VALIDATE_FUNDING_ROUNDS}) c USING (round_id) WHERE c.valid
)"""

FUNDING_GAP_DECOMPOSITION = f"""
WITH d AS (
  SELECT funder, discipline_key, sum(applications_a) AS n_a, sum(applications_b) AS n_b,
         sum(awards_a) / nullif(sum(applications_a), 0) AS own_a, sum(awards_b) / nullif(sum(applications_b), 0) AS own_b
  FROM {_VALID_ROUNDS} GROUP BY ALL HAVING sum(applications_a) + sum(applications_b) > 0
),
s AS (
  SELECT *, coalesce(own_a, own_b) AS r_a, coalesce(own_b, own_a) AS r_b,
         n_a / nullif(sum(n_a) OVER (PARTITION BY funder), 0) AS s_a,
         n_b / nullif(sum(n_b) OVER (PARTITION BY funder), 0) AS s_b
  FROM d
)
SELECT funder, count(*) AS n_disciplines, sum(s_a * r_a) - sum(s_b * r_b) AS gap,
       sum((s_a - s_b) * (r_a + r_b) / 2) AS choice_part, sum((r_a - r_b) * (s_a + s_b) / 2) AS rate_part
FROM s GROUP BY funder HAVING sum(n_a) > 0 AND sum(n_b) > 0
"""

FUNDING_GAP_DISCOVERIES = f"""
WITH {_totals('funder, year, discipline_key', _VALID_ROUNDS)},
ranked AS (
  SELECT *, count(*) OVER () * p_value / row_number() OVER (ORDER BY p_value) AS value,
         row_number() OVER (ORDER BY p_value) AS k
  FROM final WHERE p_value IS NOT NULL
),
judged AS (
  SELECT *, min(value) OVER (ORDER BY k DESC) AS q_value FROM ranked
)
SELECT funder, year, discipline_key, chi2, p_value, q_value, q_value <= 0.05e0 AS discovery, odds_ratio FROM judged
"""

FORECAST_CALIBRATION = f"""
WITH p AS (
  SELECT false AS with_bias, contest_id, state, p_carry FROM ({STATE_POSTERIORS})
  UNION ALL SELECT true, contest_id, state, p_carry FROM ({STATE_POSTERIORS_WITH_BIAS})
)
SELECT with_bias, CAST(floor(p_carry * 10 + 0.5e0) AS INTEGER) AS bin, count(*) AS n, avg(p_carry) AS mean_p,
       avg(CASE WHEN actual_a > actual_b THEN 1.0e0 ELSE 0.0e0 END) AS share_won
FROM p JOIN ({CURRENT_OUTCOMES}) o USING (contest_id, state)
WHERE p_carry IS NOT NULL AND actual_a <> actual_b GROUP BY ALL
"""

POLL_RELEASE_HISTORY = f"""
WITH r AS (SELECT DISTINCT ON (poll_id, version) * FROM polls WHERE {_VALID}),
h AS (
  SELECT r.*, (SELECT min(published_at) FROM r later
               WHERE later.poll_id = r.poll_id AND later.version > r.version) AS valid_to
  FROM r
)
SELECT poll_id, version, contest_id, pollster_id, pollster, grade, state, startdate, enddate, samplesize,
       {SPREAD} AS spread, published_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM h WHERE valid_to IS NULL OR valid_to > published_at
"""

POLLSTER_HERDING = f"""
WITH r AS (
  SELECT *, 4 * ((spread + 1) / 2) * (1 - (spread + 1) / 2) / samplesize AS v FROM ({INGEST_POLL_RELEASES})
),
s AS (
  SELECT p.poll_id, p.pollster_id, any_value(p.spread) - avg(e.spread) AS deviation,
         any_value(p.v) + sum(e.v) / (count(*) * count(*)) AS variance
  FROM r p JOIN r e ON e.contest_id = p.contest_id AND e.state = p.state AND e.pollster_id <> p.pollster_id
       AND e.enddate BETWEEN p.enddate - 8 AND p.enddate - 1
  GROUP BY ALL
)
SELECT pollster_id, count(*) AS n_polls, avg(deviation) AS mean_deviation, stddev_samp(deviation) AS observed_sd,
       sqrt(avg(variance)) AS expected_sd, stddev_samp(deviation) / nullif(sqrt(avg(variance)), 0) AS ratio
FROM s GROUP BY pollster_id HAVING count(*) >= 2
"""

BY_QUERY: dict[str, str] = {
    "funding_gap_decomposition": FUNDING_GAP_DECOMPOSITION,
    "funding_gap_discoveries": FUNDING_GAP_DISCOVERIES,
    "forecast_calibration": FORECAST_CALIBRATION,
    "pollster_herding": POLLSTER_HERDING,
    "national_forecast_history": NATIONAL_FORECAST_HISTORY,
    "non_overlapping_polls": NON_OVERLAPPING_POLLS,
    "house_corrected_state_averages": HOUSE_CORRECTED_STATE_AVERAGES,
    "polling_error_components": POLLING_ERROR_COMPONENTS,
    "state_error_correlations": STATE_ERROR_CORRELATIONS,
    "backtest_forecast_settings": BACKTEST_FORECAST_SETTINGS,
    "ingest_poll_releases": INGEST_POLL_RELEASES,
    "current_outcomes": CURRENT_OUTCOMES,
    "validate_funding_rounds": VALIDATE_FUNDING_ROUNDS,
    "normalize_pollster_names": NORMALIZE_POLLSTER_NAMES,
    "national_lead_probability": NATIONAL_LEAD_PROBABILITY,
    "latest_polls_per_pollster": LATEST_POLLS_PER_POLLSTER,
    "pooled_national_estimate": POOLED_NATIONAL_ESTIMATE,
    "national_posterior_with_bias": NATIONAL_POSTERIOR_WITH_BIAS,
    "state_estimates": STATE_ESTIMATES,
    "state_posteriors": STATE_POSTERIORS,
    "state_posteriors_sd_weight": STATE_POSTERIORS_SD_WEIGHT,
    "state_posteriors_with_bias": STATE_POSTERIORS_WITH_BIAS,
    "unpolled_states": UNPOLLED_STATES,
    "closest_states": CLOSEST_STATES,
    "poll_intervals": POLL_INTERVALS,
    "pollster_dispersion_check": POLLSTER_DISPERSION_CHECK,
    "poll_outcome_errors": POLL_OUTCOME_ERRORS,
    "interval_coverage": INTERVAL_COVERAGE,
    "poll_backtest": POLL_BACKTEST,
    "coverage_by_pollster": COVERAGE_BY_POLLSTER,
    "top_pollsters_by_coverage": TOP_POLLSTERS_BY_COVERAGE,
    "coverage_by_state": COVERAGE_BY_STATE,
    "sign_hit_rate_by_state": SIGN_HIT_RATE_BY_STATE,
    "median_error": MEDIAN_ERROR,
    "error_box_by_state": ERROR_BOX_BY_STATE,
    "error_box_by_state_min5": ERROR_BOX_BY_STATE_MIN5,
    "latest_scored_polls": LATEST_SCORED_POLLS,
    "coverage_by_grade": COVERAGE_BY_GRADE,
    "pollster_scorecard": POLLSTER_SCORECARD,
    "error_by_region": ERROR_BY_REGION,
    "forecast_scorecard": FORECAST_SCORECARD,
    "national_poll_summary_by_pollster": NATIONAL_POLL_SUMMARY_BY_POLLSTER,
    "pollster_spread_histogram": POLLSTER_SPREAD_HISTOGRAM,
    "active_national_pollsters": ACTIVE_NATIONAL_POLLSTERS,
    "candidate_shares_long": CANDIDATE_SHARES_LONG,
    "unit_poll_coverage": UNIT_POLL_COVERAGE,
    "pollster_house_effects": POLLSTER_HOUSE_EFFECTS,
    "pollster_house_effects_overall": POLLSTER_HOUSE_EFFECTS_OVERALL,
    "poll_validation_summary": POLL_VALIDATION_SUMMARY,
    "poll_revision_changes": POLL_REVISION_CHANGES,
    "funding_column_sums": FUNDING_COLUMN_SUMS,
    "funding_totals": FUNDING_TOTALS,
    "funding_group_rates": FUNDING_GROUP_RATES,
    "funding_pooled_rate": FUNDING_POOLED_RATE,
    "funding_contingency_table": FUNDING_CONTINGENCY_TABLE,
    "funding_expected_counts": FUNDING_EXPECTED_COUNTS,
    "funding_chi_squared": FUNDING_CHI_SQUARED,
    "funding_odds_ratio": FUNDING_ODDS_RATIO,
    "funding_chi_squared_scaled": FUNDING_CHI_SQUARED_SCALED,
    "funding_association_test": FUNDING_ASSOCIATION_TEST,
    "funding_association_by_discipline": FUNDING_ASSOCIATION_BY_DISCIPLINE,
    "funding_association_by_funder_year": FUNDING_ASSOCIATION_BY_FUNDER_YEAR,
}
