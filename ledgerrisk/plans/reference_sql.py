"""DuckDB SQL stating what each query returns, over the input tables registered as views.

These are independent, deliberately naive formulations (pairwise AUC,
per-threshold KS, correlated window filters) used to test the Spark jobs on
small tables.  Timestamps are returned as naive UTC.  Defaults match the
jobs' defaults.
"""

from __future__ import annotations

import datetime as dt

AS_OF = "2026-05-31"

# UTC instant of an event-time text, NULL when unusable (same accepted forms as the Spark parser).
_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def event_time_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{_PATTERN}') THEN timezone('UTC', try_strptime("
        f"substr({c}, 1, 10) || 'T' || substr({c}, 12, 8) || '.' || rpad(regexp_extract({c}, '\\.(\\d+)', 1), 6, '0')"
        f" || coalesce(nullif(regexp_extract({c}, '([+-]\\d{{2}}:\\d{{2}})$', 1), ''), '+00:00'),"
        f" '%Y-%m-%dT%H:%M:%S.%f%z')) END"
    )


def checked_cte(source: str = "bronze_txn") -> str:
    return f"""checked AS (
  SELECT transaction_id, account_id, amount, merchant_id, transaction_type, "timestamp",
         timezone('UTC', ingested_at) AS ingested_at,
         {event_time_sql('"timestamp"')} AS event_time,
         CASE WHEN isfinite(amount) THEN TRY_CAST(amount AS DECIMAL(18,2)) END AS money
  FROM {source}),
reasons AS (
  SELECT *, CASE WHEN transaction_id IS NULL OR account_id IS NULL THEN 'missing_id'
                 WHEN event_time IS NULL THEN 'bad_time'
                 WHEN money IS NULL THEN 'bad_amount'
                 WHEN money <= 0 THEN 'non_positive_amount' END AS reject_reason
  FROM checked)"""


def silver_cte(source: str = "bronze_txn") -> str:
    return checked_cte(source) + """,
silver_base AS (
  SELECT transaction_id, account_id, money AS amount, merchant_id, transaction_type, "timestamp",
         min(ingested_at) AS ingested_at, min(event_time) AS event_time
  FROM reasons WHERE reject_reason IS NULL
  GROUP BY transaction_id, account_id, money, merchant_id, transaction_type, "timestamp"),
silver AS (
  SELECT *, CAST(event_time AS DATE) AS event_date, CAST(hour(event_time) AS INTEGER) AS event_hour,
         isodow(event_time) IN (6, 7) AS is_weekend
  FROM silver_base)"""


def _bounds(as_of: str, days: int) -> tuple[str, str]:
    d = dt.date.fromisoformat(as_of)
    return str(d - dt.timedelta(days=days)), str(d + dt.timedelta(days=1))


def gold_cte(as_of: str = AS_OF, days: int = 30, silver: str = "silver", name: str = "gold") -> str:
    start, end = _bounds(as_of, days)
    return f"""{name}_win AS (
  SELECT * FROM {silver} WHERE event_time >= TIMESTAMP '{start}' AND event_time < TIMESTAMP '{end}'
    AND account_id IS NOT NULL AND amount > 0),
{name}_st AS (
  SELECT account_id, sum(amount) AS s, count(*) AS n, stddev_samp(CAST(amount AS DOUBLE)) AS v,
         count(DISTINCT merchant_id) AS m, max(event_time) AS lst
  FROM {name}_win GROUP BY account_id),
{name}_hv AS (
  SELECT w.account_id, count(*) AS h FROM {name}_win w JOIN {name}_st t ON w.account_id = t.account_id
  WHERE w.amount * t.n >= 2 * t.s GROUP BY w.account_id),
{name} AS (
  SELECT t.account_id, CAST(s AS DOUBLE) AS spend_30d, CAST(n AS BIGINT) AS txn_count_30d,
         CAST(s AS DOUBLE) / n AS avg_amount_30d, v AS spend_volatility_30d, CAST(m AS BIGINT) AS merchant_diversity_30d,
         CAST(date_diff('day', CAST(lst AS DATE), DATE '{as_of}') AS INTEGER) AS recency_days,
         CASE WHEN n <= 2 THEN 1 ELSE 0 END AS low_activity_flag_30d,
         coalesce(h, 0) / n AS high_value_txn_ratio_30d, DATE '{as_of}' AS process_date
  FROM {name}_st t LEFT JOIN {name}_hv USING (account_id))"""


def ticket_sql(spend: str, count: str) -> str:
    return (f"CASE WHEN {count} > 0 THEN ((2 * CAST(round({spend} * 100) AS BIGINT) + {count}) // (2 * {count})) / 100.0"
            f" ELSE 0.0 END")


def stress_sql(ticket: str, count: str, inactive: str) -> str:
    return (f"CASE WHEN ({inactive} = 1 AND {ticket} > 35000) OR ({count} <= 2 AND {ticket} > 40000)"
            f" THEN 1 ELSE 0 END")


def training_cte(gold: str = "gold", name: str = "training") -> str:
    return f"""{name}_feat AS (
  SELECT account_id, spend_30d, txn_count_30d, {ticket_sql('spend_30d', 'txn_count_30d')} AS spend_per_txn_30d,
         CASE WHEN recency_days > 30 THEN 1 ELSE 0 END AS recency_days_is_inactive_30d
  FROM {gold}),
{name} AS (
  SELECT *, {stress_sql('spend_per_txn_30d', 'txn_count_30d', 'recency_days_is_inactive_30d')} AS behavioral_stress_flag
  FROM {name}_feat)"""


def draw_sql(purpose: str, key: str = "account_id", seed: int = 42) -> str:
    return f"(CAST('0x' || substr(md5('{seed}:{purpose}:' || CAST({key} AS VARCHAR)), 1, 8) AS UBIGINT) / 4294967296.0)"


SIMULATED_CTE = f"""labelled AS (
  SELECT *, CASE WHEN {draw_sql('default')} < CASE WHEN behavioral_stress_flag = 1 THEN 0.15 ELSE 0.02 END
                 THEN 1 ELSE 0 END AS observed_default_flag
  FROM training)"""

GOLD_COLS = ("account_id, spend_30d, txn_count_30d, avg_amount_30d, spend_volatility_30d, merchant_diversity_30d, "
             "recency_days, low_activity_flag_30d, high_value_txn_ratio_30d")
TRAIN_COLS = ("account_id, spend_30d, txn_count_30d, spend_per_txn_30d, recency_days_is_inactive_30d, "
              "behavioral_stress_flag")

SILVER_COLS = ('transaction_id, account_id, amount, merchant_id, transaction_type, "timestamp", ingested_at, '
               "event_time, event_date, event_hour, is_weekend")

SILVER_TRANSACTIONS_SQL = f"WITH {silver_cte()}\nSELECT {SILVER_COLS} FROM silver"

SILVER_REJECTS_SQL = f"""WITH {checked_cte()}
SELECT transaction_id, account_id, amount, merchant_id, transaction_type, "timestamp", ingested_at, reject_reason
FROM reasons WHERE reject_reason IS NOT NULL"""

PAYLOAD = 'transaction_id, account_id, amount, merchant_id, transaction_type, "timestamp"'

BRONZE_REPLAY_DEDUP_SQL = f"""SELECT {PAYLOAD}, timezone('UTC', min(ingested_at)) AS ingested_at, count(*) AS copies
FROM bronze_txn GROUP BY {PAYLOAD}"""

TRANSACTION_ID_COLLISIONS_SQL = f"""WITH p AS (
  SELECT {PAYLOAD}, count(*) AS c FROM bronze_txn WHERE transaction_id IS NOT NULL GROUP BY {PAYLOAD})
SELECT transaction_id, count(*) AS payloads, count(DISTINCT account_id) AS accounts, CAST(sum(c) AS BIGINT) AS "rows"
FROM p GROUP BY transaction_id HAVING count(*) >= 2"""

BRONZE_LANDING_AUDIT_SQL = f"""WITH pr AS (
  SELECT {PAYLOAD}, ingested_at, count(*) AS c FROM bronze_txn GROUP BY {PAYLOAD}, ingested_at),
f AS (SELECT {PAYLOAD}, min(ingested_at) AS first_at FROM bronze_txn GROUP BY {PAYLOAD})
SELECT timezone('UTC', pr.ingested_at) AS ingested_at, CAST(sum(c) AS BIGINT) AS "rows", count(*) AS distinct_payloads,
       count(*) FILTER (WHERE pr.ingested_at = f.first_at) AS first_seen_payloads,
       count(*) - count(*) FILTER (WHERE pr.ingested_at = f.first_at) AS replayed_payloads
FROM pr JOIN f ON pr.transaction_id IS NOT DISTINCT FROM f.transaction_id
  AND pr.account_id IS NOT DISTINCT FROM f.account_id AND pr.amount IS NOT DISTINCT FROM f.amount
  AND pr.merchant_id IS NOT DISTINCT FROM f.merchant_id AND pr.transaction_type IS NOT DISTINCT FROM f.transaction_type
  AND pr."timestamp" IS NOT DISTINCT FROM f."timestamp"
GROUP BY pr.ingested_at"""

TRANSACTION_TIME_PARTS_SQL = f"""WITH t AS (SELECT DISTINCT "timestamp" FROM bronze_txn WHERE "timestamp" IS NOT NULL),
p AS (SELECT "timestamp", {event_time_sql('"timestamp"')} AS event_time FROM t)
SELECT "timestamp", event_time, CAST(event_time AS DATE) AS event_date, CAST(hour(event_time) AS INTEGER) AS event_hour,
       coalesce(isodow(event_time) IN (6, 7), false) AS is_weekend
FROM p"""

LAYER_ROW_RECONCILIATION_SQL = f"""WITH {silver_cte()},
c AS (SELECT (SELECT count(*) FROM bronze_txn) AS b, (SELECT count(*) FROM reasons WHERE reject_reason IS NOT NULL) AS r,
             (SELECT count(*) FROM silver) AS s)
SELECT 'bronze_rows' AS stage, CAST(b AS BIGINT) AS "rows" FROM c
UNION ALL SELECT 'rejected', CAST(r AS BIGINT) FROM c
UNION ALL SELECT 'duplicates_dropped', CAST(b - r - s AS BIGINT) FROM c
UNION ALL SELECT 'silver_rows', CAST(s AS BIGINT) FROM c"""

ACCOUNT_LIFETIME_TOTALS_SQL = f"""WITH p AS (SELECT DISTINCT {PAYLOAD} FROM bronze_txn)
SELECT account_id, sum(amount) AS total_amount, count(*) AS txn_rows
FROM p WHERE account_id IS NOT NULL AND isfinite(amount) GROUP BY account_id"""

GOLD_ACCOUNT_RISK_30D_SQL = f"WITH {silver_cte()},\n{gold_cte()}\nSELECT {GOLD_COLS}, process_date FROM gold"

ACCOUNT_FEATURES_GATED_SQL = f"""WITH {silver_cte()},
{gold_cte()},
{training_cte()}
SELECT account_id, spend_30d, txn_count_30d, spend_per_txn_30d, recency_days_is_inactive_30d FROM training"""

PD_TRAINING_DATASET_SQL = f"""WITH {silver_cte()},
{gold_cte()},
{training_cte()}
SELECT {TRAIN_COLS} FROM training"""

STRESSED_ACCOUNTS_ON_DATE_SQL = PD_TRAINING_DATASET_SQL + " WHERE behavioral_stress_flag = 1"

SIMULATED_DEFAULT_FLAG_SQL = f"""WITH {silver_cte()},
{gold_cte()},
{training_cte()},
{SIMULATED_CTE}
SELECT {TRAIN_COLS}, observed_default_flag FROM labelled"""

STRATIFIED_HOLDOUT_SPLIT_SQL = f"""WITH {silver_cte()},
{gold_cte()},
{training_cte()},
{SIMULATED_CTE},
ranked AS (
  SELECT account_id, observed_default_flag,
         row_number() OVER (PARTITION BY observed_default_flag ORDER BY {draw_sql('split')}, account_id) AS rk,
         count(*) OVER (PARTITION BY observed_default_flag) AS n
  FROM labelled)
SELECT account_id, observed_default_flag, rk <= floor(0.3 * n + 0.5) AS is_test FROM ranked"""

DEFAULT_RATE_BAND_CHECK_SQL = f"""WITH {silver_cte()},
{gold_cte()},
{training_cte()},
{SIMULATED_CTE},
a AS (SELECT count(*) AS n, CAST(coalesce(sum(observed_default_flag), 0) AS BIGINT) AS d FROM labelled)
SELECT n AS "rows", d AS defaults, CASE WHEN n > 0 THEN d / n END AS default_rate, 0.005 AS low, 0.25 AS high,
       coalesce(CASE WHEN n > 0 THEN d / n END BETWEEN 0.005 AND 0.25, false) AS passed
FROM a"""

FEATURE_QUALITY_REPORT_SQL = f"""WITH {silver_cte()},
{gold_cte()},
{training_cte()},
f AS (SELECT * FROM training_feat),
a AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE spend_30d IS NULL) AS ns, count(*) FILTER (WHERE txn_count_30d IS NULL) AS nc,
  count(*) FILTER (WHERE recency_days_is_inactive_30d IS NULL) AS ni,
  count(*) FILTER (WHERE txn_count_30d < 0) AS gc, count(*) FILTER (WHERE spend_30d < 0) AS gs,
  count(*) FILTER (WHERE spend_per_txn_30d < 0) AS gt,
  count(*) FILTER (WHERE recency_days_is_inactive_30d NOT IN (0, 1)) AS di FROM f)
SELECT 1 AS rule_order, 'not_empty' AS rule, '*' AS column_name, CAST(CASE WHEN n = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations,
       CAST(n AS DOUBLE) AS observed, n > 0 AS passed FROM a
UNION ALL SELECT 2, 'null_rate', 'spend_30d', ns, CASE WHEN n > 0 THEN ns / n END, coalesce(ns / nullif(n, 0) <= 0.05, true) FROM a
UNION ALL SELECT 3, 'null_rate', 'txn_count_30d', nc, CASE WHEN n > 0 THEN nc / n END, coalesce(nc / nullif(n, 0) <= 0.05, true) FROM a
UNION ALL SELECT 4, 'null_rate', 'recency_days_is_inactive_30d', ni, CASE WHEN n > 0 THEN ni / n END, coalesce(ni / nullif(n, 0) <= 0.05, true) FROM a
UNION ALL SELECT 5, 'non_negative', 'txn_count_30d', gc, gc, gc = 0 FROM a
UNION ALL SELECT 6, 'non_negative', 'spend_30d', gs, gs, gs = 0 FROM a
UNION ALL SELECT 7, 'non_negative', 'spend_per_txn_30d', gt, gt, gt = 0 FROM a
UNION ALL SELECT 8, 'domain', 'recency_days_is_inactive_30d', di, di, di = 0 FROM a"""


def _last_before(as_of: str) -> str:
    end = str(dt.date.fromisoformat(as_of) + dt.timedelta(days=1))
    return f"""last_ev AS (SELECT account_id, max(event_time) AS lst FROM silver
  WHERE event_time < TIMESTAMP '{end}' AND account_id IS NOT NULL GROUP BY account_id)"""


STRESS_RULE_90D_SQL = f"""WITH {silver_cte()},
{_last_before(AS_OF)},
w AS (SELECT account_id, count(*) AS n, sum(amount) AS s FROM silver
  WHERE event_time >= TIMESTAMP '{_bounds(AS_OF, 90)[0]}' AND event_time < TIMESTAMP '{_bounds(AS_OF, 90)[1]}'
  GROUP BY account_id),
j AS (SELECT l.account_id, CAST(coalesce(n, 0) AS BIGINT) AS txn_count_90d, coalesce(CAST(s AS DOUBLE), 0.0) AS spend_90d,
        CAST(date_diff('day', CAST(lst AS DATE), DATE '{AS_OF}') AS INTEGER) AS recency_days
  FROM last_ev l LEFT JOIN w USING (account_id)),
k AS (SELECT *, {ticket_sql('spend_90d', 'txn_count_90d')} AS spend_per_txn_90d,
        CASE WHEN recency_days > 30 THEN 1 ELSE 0 END AS inactive_30d FROM j)
SELECT account_id, txn_count_90d, spend_90d, spend_per_txn_90d, recency_days, inactive_30d,
       {stress_sql('spend_per_txn_90d', 'txn_count_90d', 'inactive_30d')} AS behavioral_stress_flag FROM k"""

DORMANT_ACCOUNT_PROFILE_SQL = f"""WITH {silver_cte()},
{gold_cte()},
{_last_before(AS_OF)}
SELECT {GOLD_COLS}, process_date FROM gold
UNION ALL
SELECT account_id, 0.0, CAST(0 AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(0 AS BIGINT),
       CAST(date_diff('day', CAST(lst AS DATE), DATE '{AS_OF}') AS INTEGER), 1, 0.0, DATE '{AS_OF}'
FROM last_ev WHERE account_id NOT IN (SELECT account_id FROM gold)"""

HIGH_VALUE_TRANSACTIONS_SQL = f"""WITH {silver_cte()},
{gold_cte()}
SELECT w.account_id, w.transaction_id, w.amount, w.merchant_id, w.event_time,
       CAST(t.s AS DOUBLE) / t.n AS account_mean, CASE WHEN w.amount * t.n >= 2 * t.s THEN 1 ELSE 0 END AS is_high_value
FROM gold_win w JOIN gold_st t ON w.account_id = t.account_id"""

POINT_IN_TIME_PROFILE_SQL = f"""WITH landed AS (SELECT * FROM bronze_txn WHERE ingested_at <= TIMESTAMPTZ '2026-05-01 03:00:00+00'),
{silver_cte('landed')},
{gold_cte('2026-04-30')}
SELECT {GOLD_COLS}, process_date FROM gold"""

GOLD_CONTRACT_CHECK_SQL = f"""WITH {silver_cte()},
{gold_cte()},
a AS (SELECT (SELECT count(*) FROM (SELECT account_id FROM gold WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1))
             + (SELECT count(*) FROM gold WHERE account_id IS NULL) AS dup,
             (SELECT count(*) FROM gold WHERE recency_days IS NULL OR recency_days NOT BETWEEN 0 AND 30) AS win,
             (SELECT count(*) FROM gold WHERE spend_30d < 0 OR avg_amount_30d < 0) AS neg)
SELECT 'one_row_per_account' AS rule, CAST(dup AS BIGINT) AS violations, dup = 0 AS passed FROM a
UNION ALL SELECT 'window_respected', CAST(win AS BIGINT), win = 0 FROM a
UNION ALL SELECT 'no_negative_money', CAST(neg AS BIGINT), neg = 0 FROM a"""

STRESS_FLAG_TRANSITIONS_SQL = f"""WITH {silver_cte()},
{gold_cte('2026-04-30', name='g1')},
{gold_cte(AS_OF, name='g2')},
{training_cte('g1', 't1')},
{training_cte('g2', 't2')},
m AS (SELECT coalesce(CAST(t1.behavioral_stress_flag AS VARCHAR), 'absent') AS from_state,
             coalesce(CAST(t2.behavioral_stress_flag AS VARCHAR), 'absent') AS to_state
      FROM t1 FULL OUTER JOIN t2 ON t1.account_id = t2.account_id)
SELECT from_state, to_state, count(*) AS accounts FROM m GROUP BY from_state, to_state"""

DATES_CTE = """dates AS (
  SELECT DISTINCT CAST(try_strptime(trim(process_date), '%Y-%m-%d') AS DATE) AS process_date
  FROM process_calendar
  WHERE regexp_matches(trim(process_date), '^\\d{4}-\\d{2}-\\d{2}$') AND try_strptime(trim(process_date), '%Y-%m-%d') IS NOT NULL)"""

SNAPSHOT_CTE = """snap_win AS (
  SELECT d.process_date, s.* FROM silver s JOIN dates d
    ON s.event_time >= CAST(d.process_date - INTERVAL 30 DAY AS TIMESTAMP)
   AND s.event_time < CAST(d.process_date + INTERVAL 1 DAY AS TIMESTAMP)
  WHERE s.account_id IS NOT NULL AND s.amount > 0),
snap_st AS (
  SELECT process_date, account_id, sum(amount) AS s, count(*) AS n, stddev_samp(CAST(amount AS DOUBLE)) AS v,
         count(DISTINCT merchant_id) AS m, max(event_time) AS lst
  FROM snap_win GROUP BY process_date, account_id),
snap_hv AS (
  SELECT w.process_date, w.account_id, count(*) AS h FROM snap_win w
  JOIN snap_st t ON w.account_id = t.account_id AND w.process_date = t.process_date
  WHERE w.amount * t.n >= 2 * t.s GROUP BY w.process_date, w.account_id),
snaps AS (
  SELECT t.account_id, t.process_date, CAST(s AS DOUBLE) AS spend_30d, CAST(n AS BIGINT) AS txn_count_30d,
         CAST(s AS DOUBLE) / n AS avg_amount_30d, v AS spend_volatility_30d, CAST(m AS BIGINT) AS merchant_diversity_30d,
         CAST(date_diff('day', CAST(lst AS DATE), t.process_date) AS INTEGER) AS recency_days,
         CASE WHEN n <= 2 THEN 1 ELSE 0 END AS low_activity_flag_30d,
         coalesce(h, 0) / n AS high_value_txn_ratio_30d
  FROM snap_st t LEFT JOIN snap_hv USING (account_id, process_date))"""

SNAP_TRAIN_CTE = f"""snap_train AS (
  SELECT account_id, process_date, spend_30d, txn_count_30d,
         {ticket_sql('spend_30d', 'txn_count_30d')} AS spend_per_txn_30d,
         CASE WHEN recency_days > 30 THEN 1 ELSE 0 END AS recency_days_is_inactive_30d, low_activity_flag_30d
  FROM snaps),
snap_flag AS (
  SELECT *, {stress_sql('spend_per_txn_30d', 'txn_count_30d', 'recency_days_is_inactive_30d')} AS behavioral_stress_flag
  FROM snap_train)"""

LABEL_CTE = """outcomes AS (SELECT DISTINCT account_id, event_date FROM default_events WHERE event_date IS NOT NULL),
labels AS (
  SELECT s.account_id, s.process_date,
         CASE WHEN EXISTS (SELECT 1 FROM outcomes o WHERE o.account_id = s.account_id AND o.event_date > s.process_date
                             AND o.event_date <= least(s.process_date + INTERVAL 180 DAY, DATE '2026-06-30')) THEN 1
              WHEN s.process_date + INTERVAL 180 DAY <= DATE '2026-06-30' THEN 0 END AS default_within_180d
  FROM snaps s)"""

SNAP_BASE = f"WITH {silver_cte()},\n{DATES_CTE},\n{SNAPSHOT_CTE}"

GOLD_SNAPSHOT_BACKFILL_SQL = f"""{SNAP_BASE}
SELECT account_id, process_date, spend_30d, txn_count_30d, avg_amount_30d, spend_volatility_30d, merchant_diversity_30d,
       recency_days, low_activity_flag_30d, high_value_txn_ratio_30d FROM snaps"""

PROCESS_DATE_READINESS_SQL = f"""{SNAP_BASE}
SELECT d.process_date, CAST(count(s.account_id) AS BIGINT) AS gold_rows, count(s.account_id) > 0 AS ready
FROM dates d LEFT JOIN snaps s ON s.process_date = d.process_date GROUP BY d.process_date"""

LATE_EVENT_AUDIT_SQL = f"""{SNAP_BASE}
SELECT d.process_date, CAST(count(w.account_id) AS BIGINT) AS window_rows,
       CAST(count(w.account_id) FILTER (WHERE w.ingested_at > CAST(d.process_date + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 3 HOUR) AS BIGINT) AS late_rows,
       CAST(count(DISTINCT w.account_id) FILTER (WHERE w.ingested_at > CAST(d.process_date + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 3 HOUR) AS BIGINT) AS late_accounts
FROM dates d LEFT JOIN snap_win w ON w.process_date = d.process_date GROUP BY d.process_date"""

DEFAULT_HORIZON_LABEL_SQL = f"""{SNAP_BASE},
{LABEL_CTE}
SELECT account_id, process_date, default_within_180d FROM labels"""

HORIZON_TRAINING_DATASET_SQL = f"""{SNAP_BASE},
{SNAP_TRAIN_CTE},
{LABEL_CTE}
SELECT f.account_id, f.process_date, spend_30d, txn_count_30d, spend_per_txn_30d, recency_days_is_inactive_30d,
       behavioral_stress_flag, default_within_180d
FROM snap_flag f JOIN labels l USING (account_id, process_date) WHERE default_within_180d IS NOT NULL"""

STRESS_SHARE_BY_DATE_SQL = f"""{SNAP_BASE},
{SNAP_TRAIN_CTE}
SELECT process_date, count(*) AS accounts, count(*) FILTER (WHERE behavioral_stress_flag = 1) AS stressed,
       count(*) FILTER (WHERE behavioral_stress_flag = 1) / count(*) AS stressed_share,
       count(*) FILTER (WHERE low_activity_flag_30d = 1) AS low_activity
FROM snap_flag GROUP BY process_date"""

STRESS_SEGMENT_DEFAULT_RATES_SQL = f"""{SNAP_BASE},
{SNAP_TRAIN_CTE},
{LABEL_CTE}
SELECT process_date, behavioral_stress_flag, count(*) AS accounts, count(*) FILTER (WHERE default_within_180d = 1) AS defaults,
       count(*) FILTER (WHERE default_within_180d = 1) / count(*) AS default_rate
FROM snap_flag JOIN labels USING (account_id, process_date) WHERE default_within_180d IS NOT NULL
GROUP BY process_date, behavioral_stress_flag"""


def _model_z(alias: str) -> str:
    return f"""coalesce((SELECT coefficient FROM model_coefficients c WHERE c.model_id = m.model_id AND c.feature = 'intercept'), 0)
    + coalesce((SELECT coefficient FROM model_coefficients c WHERE c.model_id = m.model_id AND c.feature = 'spend_per_txn_30d'), 0) * {alias}.spend_per_txn_30d
    + coalesce((SELECT coefficient FROM model_coefficients c WHERE c.model_id = m.model_id AND c.feature = 'txn_count_30d'), 0) * {alias}.txn_count_30d
    + coalesce((SELECT coefficient FROM model_coefficients c WHERE c.model_id = m.model_id AND c.feature = 'recency_days_is_inactive_30d'), 0) * {alias}.recency_days_is_inactive_30d
    + coalesce((SELECT coefficient FROM model_coefficients c WHERE c.model_id = m.model_id AND c.feature = 'behavioral_stress_flag'), 0) * {alias}.behavioral_stress_flag"""


PD_SCORING_BATCH_SQL = f"""WITH {silver_cte()},
{gold_cte()},
{training_cte()},
models AS (SELECT DISTINCT model_id FROM model_coefficients)
SELECT t.account_id, m.model_id, 1 / (1 + exp(-({_model_z('t')}))) AS pd
FROM training t, models m"""

SNAPSHOT_PD_SCORING_SQL = f"""{SNAP_BASE},
{SNAP_TRAIN_CTE},
models AS (SELECT DISTINCT model_id FROM model_coefficients)
SELECT t.account_id, t.process_date, m.model_id, 1 / (1 + exp(-({_model_z('t')}))) AS pd
FROM snap_flag t, models m"""

MODEL_SANITY_CHECK_SQL = """WITH m AS (
  SELECT model_id,
         max(coefficient) FILTER (WHERE feature = 'intercept') AS intercept,
         coalesce(bool_or(feature = 'spend_per_txn_30d' AND coefficient >= 0), false)
         AND coalesce(bool_or(feature = 'txn_count_30d' AND coefficient <= 0), false)
         AND coalesce(bool_or(feature = 'recency_days_is_inactive_30d' AND coefficient >= 0), false)
         AND coalesce(bool_or(feature = 'behavioral_stress_flag' AND coefficient >= 0), false) AS signs_ok
  FROM model_coefficients GROUP BY model_id)
SELECT model_id, intercept, coalesce(intercept < 0, false) AS intercept_negative, signs_ok,
       coalesce(intercept < 0, false) AND signs_ok AS passed FROM m"""

ACCOUNT_DEFAULT_HISTORY_SQL = """WITH e AS (SELECT *, upper(trim(event_type)) AS t FROM default_events)
SELECT account_id, min(event_date) AS first_event_date,
       min(event_date) FILTER (WHERE t = 'DPD90') AS first_dpd90_date,
       min(event_date) FILTER (WHERE t = 'CHARGE_OFF') AS first_charge_off_date,
       count(DISTINCT (t, event_date)) FILTER (WHERE event_date IS NOT NULL) AS events,
       count(*) AS reports
FROM e GROUP BY account_id"""

DEFAULT_EVENT_STREAM_DEDUP_SQL = """WITH e AS (SELECT *, upper(trim(event_type)) AS t FROM default_events WHERE event_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id, t, event_date ORDER BY reported_at, event_id) AS rk,
             count(*) OVER (PARTITION BY account_id, t, event_date) AS n FROM e)
SELECT account_id, t AS event_type, event_date, event_id AS first_event_id, source_system AS first_source,
       timezone('UTC', reported_at) AS first_reported_at, n AS reports
FROM r WHERE rk = 1"""

SCORES_CTE = """dedup AS (
  SELECT * FROM pd_scores QUALIFY row_number() OVER (PARTITION BY account_id, score_date, model_id ORDER BY score_id) = 1),
valid AS (
  SELECT * FROM pd_scores WHERE isfinite(pd) AND pd >= 0 AND pd <= 1
  QUALIFY row_number() OVER (PARTITION BY account_id, score_date, model_id ORDER BY score_id) = 1),
scored AS (
  SELECT * FROM pd_scores WHERE isfinite(pd) AND pd >= 0 AND pd <= 1 AND observed_default_flag IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, score_date, model_id ORDER BY score_id) = 1),
runs AS (SELECT DISTINCT model_id, score_date FROM pd_scores),
cnt AS (SELECT model_id, score_date, count(*) FILTER (WHERE observed_default_flag = 1) AS p,
               count(*) FILTER (WHERE observed_default_flag = 0) AS n FROM scored GROUP BY model_id, score_date),
pairs AS (
  SELECT a.model_id, a.score_date,
         sum(CASE WHEN a.pd > b.pd THEN 1.0 WHEN a.pd = b.pd THEN 0.5 ELSE 0.0 END) AS wins
  FROM scored a JOIN scored b ON a.model_id = b.model_id AND a.score_date = b.score_date
  WHERE a.observed_default_flag = 1 AND b.observed_default_flag = 0 GROUP BY a.model_id, a.score_date),
auc AS (
  SELECT r.model_id, r.score_date, coalesce(c.p, 0) AS positives, coalesce(c.n, 0) AS negatives,
         CASE WHEN c.p > 0 AND c.n > 0 THEN w.wins / (c.p * c.n) END AS roc_auc
  FROM runs r LEFT JOIN cnt c USING (model_id, score_date) LEFT JOIN pairs w USING (model_id, score_date)),
thresholds AS (SELECT DISTINCT model_id, score_date, pd AS t FROM scored),
ks_each AS (
  SELECT t.model_id, t.score_date,
         abs(count(*) FILTER (WHERE s.observed_default_flag = 1) / max(c.p) - count(*) FILTER (WHERE s.observed_default_flag = 0) / max(c.n)) AS gap
  FROM thresholds t JOIN scored s ON s.model_id = t.model_id AND s.score_date = t.score_date AND s.pd >= t.t
  JOIN cnt c ON c.model_id = t.model_id AND c.score_date = t.score_date
  WHERE c.p > 0 AND c.n > 0
  GROUP BY t.model_id, t.score_date, t.t),
ks AS (SELECT r.model_id, r.score_date, max(gap) AS ks FROM runs r LEFT JOIN ks_each k USING (model_id, score_date)
       GROUP BY r.model_id, r.score_date),
edges_raw AS (
  SELECT model_id, score_date, unnest(quantile_cont(pd, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])) AS e
  FROM valid GROUP BY model_id, score_date),
edges AS (
  SELECT model_id, score_date, e AS edge,
         CAST(row_number() OVER (PARTITION BY model_id, score_date ORDER BY e) - 1 AS INTEGER) AS edge_index,
         count(*) OVER (PARTITION BY model_id, score_date) AS k
  FROM (SELECT DISTINCT model_id, score_date, round(e, 12) AS e FROM edges_raw)),
buckets AS (
  SELECT v.score_id, v.model_id, v.score_date, v.pd, v.observed_default_flag,
         CAST((SELECT count(*) FROM edges g WHERE g.model_id = v.model_id AND g.score_date = v.score_date
                AND g.edge_index > 0 AND g.edge_index < g.k - 1 AND g.edge < round(v.pd, 12)) AS INTEGER) AS bucket
  FROM valid v)"""

SCORE_ROC_AUC_SQL = f"WITH {SCORES_CTE}\nSELECT model_id, score_date, positives, negatives, roc_auc FROM auc"

SCORE_KS_STATISTIC_SQL = f"WITH {SCORES_CTE}\nSELECT model_id, score_date, ks FROM ks"

CUMULATIVE_CAPTURE_CURVE_SQL = f"""WITH {SCORES_CTE},
per AS (SELECT model_id, score_date, pd, count(*) FILTER (WHERE observed_default_flag = 1) AS defaults,
               count(*) FILTER (WHERE observed_default_flag = 0) AS non_defaults FROM scored GROUP BY model_id, score_date, pd)
SELECT x.model_id, x.score_date, x.pd, x.defaults, x.non_defaults,
       CASE WHEN c.p > 0 THEN (SELECT count(*) FROM scored s WHERE s.model_id = x.model_id AND s.score_date = x.score_date
                                 AND s.pd >= x.pd AND s.observed_default_flag = 1) / c.p END AS cum_default_share,
       CASE WHEN c.n > 0 THEN (SELECT count(*) FROM scored s WHERE s.model_id = x.model_id AND s.score_date = x.score_date
                                 AND s.pd >= x.pd AND s.observed_default_flag = 0) / c.n END AS cum_non_default_share
FROM per x JOIN cnt c USING (model_id, score_date)"""

SCORE_BUCKET_EDGES_SQL = f"WITH {SCORES_CTE}\nSELECT model_id, score_date, edge_index, edge FROM edges"

SCORE_BUCKETS_SQL = f"WITH {SCORES_CTE}\nSELECT score_id, model_id, score_date, pd, bucket FROM buckets"

DECILE_DEFAULT_RATES_SQL = f"""WITH {SCORES_CTE}
SELECT model_id, score_date, bucket, count(*) AS "rows", count(*) FILTER (WHERE observed_default_flag = 1) AS defaults,
       avg(pd) AS mean_pd, count(*) FILTER (WHERE observed_default_flag = 1) / count(*) AS default_rate
FROM buckets WHERE observed_default_flag IS NOT NULL GROUP BY model_id, score_date, bucket"""

SCORE_MONITORING_BY_RUN_SQL = f"""WITH {SCORES_CTE},
vol AS (SELECT model_id, score_date, count(*) AS n, count(*) FILTER (WHERE observed_default_flag = 1) AS d, avg(pd) AS m
        FROM scored GROUP BY model_id, score_date)
SELECT r.model_id, r.score_date, CAST(coalesce(v.n, 0) AS BIGINT) AS scored_rows, CAST(coalesce(v.d, 0) AS BIGINT) AS defaults,
       CASE WHEN v.n > 0 THEN v.d / v.n END AS default_rate, v.m AS mean_pd, a.roc_auc, k.ks
FROM runs r LEFT JOIN vol v USING (model_id, score_date) LEFT JOIN auc a USING (model_id, score_date)
LEFT JOIN ks k USING (model_id, score_date)"""

RISK_ORDERING_CHECK_SQL = f"""WITH {SCORES_CTE},
m AS (SELECT model_id, score_date,
        avg(CASE WHEN isfinite(pd) AND pd BETWEEN 0 AND 1 AND behavioral_stress_flag = 0 THEN pd END) AS mean_pd_unstressed,
        avg(CASE WHEN isfinite(pd) AND pd BETWEEN 0 AND 1 AND behavioral_stress_flag = 1 THEN pd END) AS mean_pd_stressed
      FROM dedup GROUP BY model_id, score_date)
SELECT model_id, score_date, mean_pd_unstressed, mean_pd_stressed, mean_pd_stressed >= mean_pd_unstressed AS passed FROM m"""

SCORE_DISTRIBUTION_SUMMARY_SQL = f"""WITH {SCORES_CTE},
m AS (SELECT model_id, score_date, count(*) AS scored_rows,
        count(*) FILTER (WHERE isfinite(pd) AND pd BETWEEN 0 AND 1) AS valid_rows,
        min(pd) FILTER (WHERE isfinite(pd) AND pd BETWEEN 0 AND 1) AS min_pd,
        max(pd) FILTER (WHERE isfinite(pd) AND pd BETWEEN 0 AND 1) AS max_pd,
        avg(pd) FILTER (WHERE isfinite(pd) AND pd BETWEEN 0 AND 1) AS mean_pd,
        var_samp(pd) FILTER (WHERE isfinite(pd) AND pd BETWEEN 0 AND 1) AS var_pd
      FROM dedup GROUP BY model_id, score_date)
SELECT *, scored_rows - valid_rows AS invalid_rows FROM m"""

PD_SCORE_VALIDATION_SQL = """WITH m AS (SELECT model_id, score_date, count(*) AS "rows",
        count(*) FILTER (WHERE pd IS NULL OR isnan(pd)) AS missing_pd,
        count(*) FILTER (WHERE pd IS NULL OR NOT isfinite(pd)) AS non_finite_pd,
        count(*) FILTER (WHERE pd < 0) AS below_zero_pd,
        count(*) FILTER (WHERE pd > 1 AND NOT isnan(pd)) AS above_one_pd
      FROM pd_scores GROUP BY model_id, score_date)
SELECT *, missing_pd = 0 AND non_finite_pd = 0 AND below_zero_pd = 0 AND above_one_pd = 0 AS passed FROM m"""

PD_SCORE_DUPLICATE_KEYS_SQL = """SELECT account_id, score_date, model_id, count(*) AS copies,
       count(DISTINCT CASE WHEN pd IS NULL THEN 'null' WHEN isnan(pd) THEN 'nan' ELSE CAST(pd AS VARCHAR) END) AS distinct_pd
FROM pd_scores GROUP BY account_id, score_date, model_id HAVING count(*) > 1"""

SCORE_POPULATION_STABILITY_SQL = f"""WITH {SCORES_CTE},
prevs AS (
  SELECT model_id, score_date, lag(score_date) OVER (PARTITION BY model_id ORDER BY score_date) AS previous_date
  FROM (SELECT DISTINCT model_id, score_date FROM valid)),
cur AS (
  SELECT v.model_id, v.score_date, p.previous_date,
         (SELECT count(*) FROM edges g WHERE g.model_id = v.model_id AND g.score_date = p.previous_date
            AND g.edge_index > 0 AND g.edge_index < g.k - 1 AND g.edge < round(v.pd, 12)) AS bucket
  FROM valid v JOIN prevs p ON v.model_id = p.model_id AND v.score_date = p.score_date
  WHERE p.previous_date IS NOT NULL),
cs AS (
  SELECT model_id, score_date, previous_date, bucket,
         count(*) / sum(count(*)) OVER (PARTITION BY model_id, score_date) AS a
  FROM cur GROUP BY model_id, score_date, previous_date, bucket),
es AS (
  SELECT model_id, score_date AS previous_date, bucket,
         count(*) / sum(count(*)) OVER (PARTITION BY model_id, score_date) AS e
  FROM buckets GROUP BY model_id, score_date, bucket),
eb AS (
  SELECT p.model_id, p.score_date, p.previous_date, es.bucket, es.e
  FROM prevs p JOIN es ON es.model_id = p.model_id AND es.previous_date = p.previous_date),
j AS (
  SELECT coalesce(cs.model_id, eb.model_id) AS model_id, coalesce(cs.score_date, eb.score_date) AS score_date,
         coalesce(cs.previous_date, eb.previous_date) AS previous_date,
         greatest(coalesce(a, 0), 1e-4) AS a, greatest(coalesce(e, 0), 1e-4) AS e
  FROM cs FULL JOIN eb ON cs.model_id = eb.model_id AND cs.score_date = eb.score_date AND cs.bucket = eb.bucket)
SELECT model_id, score_date, previous_date, sum((a - e) * ln(a / e)) AS psi, count(*) AS buckets
FROM j GROUP BY model_id, score_date, previous_date"""

ACCOUNT_RISK_MIGRATION_SQL = f"""WITH {SCORES_CTE},
pairs_of_dates AS (
  SELECT r.model_id, r.score_date AS from_date,
         (SELECT min(n.score_date) FROM runs n WHERE n.model_id = r.model_id AND n.score_date > r.score_date) AS to_date
  FROM runs r),
held AS (SELECT b.*, s.account_id FROM buckets b JOIN valid s USING (score_id, model_id, score_date, pd)),
starts AS (SELECT p.*, h.account_id, h.bucket FROM pairs_of_dates p JOIN held h
           ON h.model_id = p.model_id AND h.score_date = p.from_date WHERE p.to_date IS NOT NULL),
ends AS (SELECT p.*, h.account_id, h.bucket FROM pairs_of_dates p JOIN held h
         ON h.model_id = p.model_id AND h.score_date = p.to_date)
SELECT coalesce(s.model_id, e.model_id) AS model_id, coalesce(s.from_date, e.from_date) AS from_date,
       coalesce(s.to_date, e.to_date) AS to_date, coalesce(s.bucket, -1) AS from_bucket,
       coalesce(e.bucket, -1) AS to_bucket, count(*) AS accounts
FROM starts s FULL JOIN ends e
  ON s.model_id = e.model_id AND s.from_date = e.from_date AND s.account_id IS NOT DISTINCT FROM e.account_id
GROUP BY ALL"""

LATE_ARRIVAL_DISTRIBUTION_SQL = f"""WITH {silver_cte()},
lags AS (
  SELECT ingested_at, CASE WHEN event_time > ingested_at THEN -1
                           ELSE (epoch_us(ingested_at) - epoch_us(event_time)) // 86400000000 END AS lag_days
  FROM silver)
SELECT a.ingested_at, CAST(a.lag_days AS INTEGER) AS lag_days, count(*) AS transactions,
       (SELECT count(*) FROM lags b WHERE b.ingested_at = a.ingested_at AND b.lag_days <= a.lag_days)
       / (SELECT count(*) FROM lags b WHERE b.ingested_at = a.ingested_at) AS cumulative_share
FROM lags a GROUP BY a.ingested_at, a.lag_days"""

SCORE_OUTCOME_REFRESH_SQL = """WITH kept AS (
  SELECT * FROM pd_scores QUALIFY row_number() OVER (PARTITION BY account_id, score_date, model_id ORDER BY score_id) = 1),
judged AS (
  SELECT k.*, CASE WHEN EXISTS (SELECT 1 FROM default_events e WHERE e.account_id = k.account_id
                                  AND e.event_date > k.score_date
                                  AND e.event_date <= least(k.score_date + 180, DATE '2026-06-30')) THEN 1
                   WHEN k.score_date + 180 <= DATE '2026-06-30' THEN 0 END AS default_within_180d
  FROM kept k)
SELECT account_id, score_date, model_id, pd, default_within_180d, observed_default_flag AS delivered_flag,
       default_within_180d = observed_default_flag AS agrees
FROM judged"""

PD_SCORE_EXPLANATION_SQL = f"""WITH {silver_cte()},
{gold_cte()},
{training_cte()},
valued AS (
  SELECT t.account_id, m.model_id, m.feature, m.coefficient,
         CASE m.feature WHEN 'intercept' THEN 1.0 WHEN 'spend_30d' THEN spend_30d WHEN 'txn_count_30d' THEN txn_count_30d
              WHEN 'spend_per_txn_30d' THEN spend_per_txn_30d
              WHEN 'recency_days_is_inactive_30d' THEN recency_days_is_inactive_30d
              WHEN 'behavioral_stress_flag' THEN behavioral_stress_flag END AS value
  FROM training t, model_coefficients m)
SELECT account_id, model_id, feature, CAST(value AS DOUBLE) AS value, coefficient * value AS contribution FROM valued"""


TOPIC_OFFSET_LEDGER_SQL = """WITH d AS (
  SELECT topic, "partition", "offset", max(CAST(timezone('UTC', "timestamp") AS DATE)) OVER (
    PARTITION BY topic, "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS load_date FROM txn_messages),
loads AS (
  SELECT topic, "partition", load_date, min("offset") AS lowest, max("offset") + 1 AS end_offset, count(*) AS records
  FROM d GROUP BY ALL),
spans AS (
  SELECT *, coalesce(lag(end_offset) OVER (PARTITION BY topic, "partition" ORDER BY load_date), lowest) AS start_offset FROM loads)
SELECT topic, "partition", load_date, start_offset, end_offset, records, end_offset - start_offset - records AS missing_offsets
FROM spans"""

STORED_LAYER_READINESS_SQL = f"""{SNAP_BASE},
{LABEL_CTE},
layer_rows AS (
  SELECT 'gold' AS layer, process_date FROM snaps
  UNION ALL SELECT 'training', process_date FROM labels WHERE default_within_180d IS NOT NULL
  UNION ALL SELECT 'scores', process_date FROM snaps, (SELECT DISTINCT model_id FROM model_coefficients))
SELECT l.layer, d.process_date, count(r.layer) AS "rows", 0 AS missing_columns, 0 AS duplicate_keys, count(r.layer) > 0 AS ready
FROM dates d CROSS JOIN (VALUES ('gold'), ('training'), ('scores')) l(layer)
LEFT JOIN layer_rows r ON r.layer = l.layer AND r.process_date = d.process_date GROUP BY l.layer, d.process_date"""

EARLY_WARNING_LEAD_TIME_SQL = f"""{SNAP_BASE},
{SNAP_TRAIN_CTE},
firsts AS (SELECT account_id, min(event_date) AS first_default_date FROM default_events WHERE event_date IS NOT NULL GROUP BY account_id)
SELECT f.account_id, first_default_date, count(s.account_id) AS snapshots,
       count(s.account_id) FILTER (WHERE behavioral_stress_flag = 1) AS stressed_snapshots,
       min(process_date) FILTER (WHERE behavioral_stress_flag = 1) AS first_stressed_date,
       date_diff('day', min(process_date) FILTER (WHERE behavioral_stress_flag = 1), first_default_date) AS lead_days
FROM firsts f LEFT JOIN snap_flag s ON s.account_id = f.account_id AND s.process_date < first_default_date
  AND s.process_date >= first_default_date - INTERVAL 180 DAY
GROUP BY f.account_id, first_default_date"""

DEFAULT_VINTAGE_CURVES_SQL = f"""WITH {silver_cte()},
opened AS (SELECT account_id, CAST(date_trunc('month', min(event_time)) AS DATE) AS vintage FROM silver GROUP BY account_id),
firsts AS (SELECT account_id, min(event_date) AS dd FROM default_events WHERE event_date IS NOT NULL GROUP BY account_id),
months AS (
  SELECT vintage, m AS months_on_book, last_day(vintage + to_months(CAST(m AS INTEGER))) AS month_end
  FROM (SELECT DISTINCT vintage FROM opened), range(0, 240) r(m)
  WHERE last_day(vintage + to_months(CAST(m AS INTEGER))) <= DATE '2026-06-30')
SELECT m.vintage, months_on_book, count(*) AS accounts, count(*) FILTER (WHERE dd <= month_end) AS defaulted_accounts,
       count(*) FILTER (WHERE dd <= month_end) / count(*) AS cumulative_default_rate
FROM months m JOIN opened o ON o.vintage = m.vintage LEFT JOIN firsts f ON f.account_id = o.account_id
GROUP BY m.vintage, months_on_book"""


def all_sql() -> dict[str, str]:
    """Reference SQL per query name."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
