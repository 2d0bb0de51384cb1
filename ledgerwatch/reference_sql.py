"""DuckDB SQL stating what the queries return, used to test them.

Each constant runs over views named like the tables (``transfers``,
``accounts`` ...).  The time-window rules are written as self-joins here, so
the SQL does not share the prefix-sum method of the Spark plans.
"""

from __future__ import annotations

# One row per transfer: replays are identical rows, so DISTINCT collapses them.
_LEDGER = "SELECT DISTINCT * FROM transfers"
_USERS = f"SELECT * FROM ({_LEDGER}) WHERE user_id IS NOT NULL"
_WITHDRAWALS = (
    f"SELECT tx_id, user_id, amount_usd, \"timestamp\" AS ts FROM ({_USERS}) "
    "WHERE direction = 'withdrawal' AND \"timestamp\" IS NOT NULL AND amount_usd IS NOT NULL"
)


def _money(x: str) -> str:
    return f"('$' || format('{{:,.0f}}', {x}))"


TRANSACTIONS_SQL = _LEDGER

LARGE_TRANSACTIONS_SQL = f"""
SELECT user_id, 'LARGE_TRANSACTION' AS rule, 'MEDIUM' AS severity,
       CAST(count(*) AS VARCHAR) || ' transaction(s) >= $100,000' AS detail,
       'max ' || {_money('max(amount_usd)')} || ', total ' || {_money('sum(amount_usd)')} AS evidence
FROM ({_USERS}) WHERE amount_usd >= 100000 GROUP BY user_id
"""

STRUCTURING_SQL = f"""
WITH b AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" ASC NULLS LAST, tx_id) AS rn
  FROM ({_USERS}) WHERE amount_usd >= 90000 AND amount_usd < 100000)
SELECT user_id, 'STRUCTURING' AS rule, 'HIGH' AS severity,
       CAST(count(*) AS VARCHAR) || ' transactions in the $90,000-$100,000 band (just below threshold)' AS detail,
       'amounts: ' || string_agg(CASE WHEN rn <= 5 THEN {_money('amount_usd')} END, ', ' ORDER BY rn) AS evidence
FROM b GROUP BY user_id HAVING count(*) >= 2
"""

DAILY_WITHDRAWAL_COUNTS_SQL = f"""
SELECT user_id, CAST("timestamp" AS DATE) AS day, count(*) AS n_withdrawals,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(38,2)) AS withdrawn_usd
FROM ({_USERS}) WHERE direction = 'withdrawal' AND "timestamp" IS NOT NULL
GROUP BY user_id, CAST("timestamp" AS DATE)
"""

RAPID_FIRE_SQL = f"""
WITH d AS ({DAILY_WITHDRAWAL_COUNTS_SQL}),
p AS (SELECT *, max(n_withdrawals) OVER (PARTITION BY user_id) AS peak FROM d)
SELECT user_id, 'RAPID_FIRE' AS rule, 'HIGH' AS severity,
       'up to ' || CAST(peak AS VARCHAR) || ' withdrawals in a single day (> 5)' AS detail,
       'busiest day: ' || strftime(min(day), '%Y-%m-%d') AS evidence
FROM p WHERE n_withdrawals = peak AND peak > 5 GROUP BY user_id, peak
"""

TRAILING_24H_OUTFLOW_SQL = f"""
WITH w AS ({_WITHDRAWALS})
SELECT a.tx_id, a.user_id, a.ts AS "timestamp",
       CAST(sum(b.amount_usd) AS DECIMAL(38,2)) AS window_usd, count(*) AS window_count
FROM w a JOIN w b ON a.user_id = b.user_id AND b.ts > a.ts - INTERVAL 24 HOUR AND b.ts <= a.ts
GROUP BY a.tx_id, a.user_id, a.ts
"""

PEAK_24H_OUTFLOW_SQL = f"""
WITH s AS ({TRAILING_24H_OUTFLOW_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY window_usd DESC, "timestamp") AS rn,
             sum(window_count) OVER (PARTITION BY user_id) AS _unused
      FROM s),
w AS ({_WITHDRAWALS}),
tot AS (SELECT user_id, CAST(sum(amount_usd) AS DECIMAL(38,2)) AS total_usd, count(*) AS n_withdrawals
        FROM w GROUP BY user_id)
SELECT r.user_id, r.window_usd AS peak_usd, r."timestamp" AS peak_at, tot.total_usd, tot.n_withdrawals
FROM r JOIN tot USING (user_id) WHERE rn = 1
"""

HIGH_VELOCITY_SQL = f"""
SELECT user_id, 'HIGH_VELOCITY' AS rule, 'HIGH' AS severity,
       '24h outflow reached ' || {_money('peak_usd')} || ' (>= $1,000,000)' AS detail,
       'total period outflow ' || {_money('total_usd')} AS evidence
FROM ({PEAK_24H_OUTFLOW_SQL}) WHERE peak_usd >= 1000000
"""

FUND_FLOW_EDGES_SQL = f"""
SELECT user_id, to_address, count(*) AS n_withdrawals,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(38,2)) AS sent_usd,
       min("timestamp") AS first_at, max("timestamp") AS last_at, count(DISTINCT asset) AS n_assets
FROM ({_USERS}) WHERE direction = 'withdrawal' AND to_address IS NOT NULL
GROUP BY user_id, to_address
"""

ADDRESS_USER_COUNTS_SQL = f"""
SELECT to_address, count(DISTINCT user_id) AS n_users, count(*) AS n_withdrawals,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(38,2)) AS received_usd,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM ({_USERS}) WHERE direction = 'withdrawal' AND to_address IS NOT NULL
GROUP BY to_address
"""

SHARED_ADDRESSES_SQL = """
WITH e AS (SELECT DISTINCT to_address, user_id FROM transfers
           WHERE user_id IS NOT NULL AND direction = 'withdrawal' AND to_address IS NOT NULL),
c AS (SELECT to_address, count(*) AS n FROM e GROUP BY to_address HAVING count(*) >= 5)
SELECT e.user_id, 'SHARED_ADDRESS' AS rule, 'CRITICAL' AS severity,
       'withdrew to address used by ' || CAST(c.n AS VARCHAR) || ' distinct users (possible mixer/P2P exchanger)' AS detail,
       'address ' || substr(e.to_address, 1, 10) || '… shared by ' || CAST(c.n AS VARCHAR) || ' users' AS evidence
FROM e JOIN c USING (to_address)
"""

_DEPOSIT_OUTFLOW = f"""
WITH w AS ({_WITHDRAWALS}),
d AS (SELECT tx_id, user_id, "timestamp" AS t0, amount_usd AS amt FROM ({_USERS})
      WHERE direction = 'deposit' AND "timestamp" IS NOT NULL AND amount_usd >= 50000)
SELECT d.tx_id, d.user_id, d.t0, d.amt, CAST(coalesce(sum(w.amount_usd), 0) AS DECIMAL(38,2)) AS sent
FROM d LEFT JOIN w ON w.user_id = d.user_id AND w.ts > d.t0 AND w.ts <= d.t0 + INTERVAL 24 HOUR
GROUP BY d.tx_id, d.user_id, d.t0, d.amt
"""

PASS_THROUGH_CANDIDATES_SQL = f"""
SELECT tx_id, user_id, t0 AS deposit_at, amt AS amount_usd, sent AS sent_usd,
       CAST(sent AS DOUBLE) / CAST(amt AS DOUBLE) AS ratio
FROM ({_DEPOSIT_OUTFLOW}) WHERE sent >= 0.8 * amt AND sent <= 1.5 * amt
"""

PASS_THROUGH_SQL = f"""
WITH q AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
             ORDER BY abs(CAST(sent AS DOUBLE) - CAST(amt AS DOUBLE)) / CAST(amt AS DOUBLE), t0, tx_id) AS rn
  FROM ({_DEPOSIT_OUTFLOW}) WHERE sent >= 0.8 * amt AND sent <= 1.5 * amt),
b AS (SELECT *, CAST(round_even(CAST(sent AS DOUBLE) * 100 / CAST(amt AS DOUBLE), 0) AS BIGINT) AS pct
      FROM q WHERE rn = 1)
SELECT user_id, 'PASS_THROUGH' AS rule, 'HIGH' AS severity,
       {_money('amt')} || ' deposit forwarded out within 24h (' || {_money('sent')} || ', '
         || CAST(pct AS VARCHAR) || '%)' AS detail,
       'deposit at ' || strftime(t0, '%Y-%m-%d %H:%M') || ' -> ' || CAST(pct AS VARCHAR)
         || '% sent on (possible layering)' AS evidence
FROM b
"""

ALL_FLAGS_SQL = " UNION ALL ".join(
    f"({q})"
    for q in (
        LARGE_TRANSACTIONS_SQL,
        STRUCTURING_SQL,
        RAPID_FIRE_SQL,
        HIGH_VELOCITY_SQL,
        SHARED_ADDRESSES_SQL,
        PASS_THROUGH_SQL,
    )
)

_WEIGHTED = f"""
SELECT *, CASE severity WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 4 WHEN 'CRITICAL' THEN 8 END AS w,
       CASE rule WHEN 'LARGE_TRANSACTION' THEN 0 WHEN 'STRUCTURING' THEN 1 WHEN 'RAPID_FIRE' THEN 2
                 WHEN 'HIGH_VELOCITY' THEN 3 WHEN 'SHARED_ADDRESS' THEN 4 WHEN 'PASS_THROUGH' THEN 5 ELSE 6 END AS pos
FROM ({ALL_FLAGS_SQL})
"""

RISK_SCORES_SQL = f"""
WITH f AS ({_WEIGHTED}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY w DESC, pos DESC, rule DESC) AS rn FROM f)
SELECT user_id, CAST(sum(w) AS BIGINT) AS risk_score, count(*) AS n_flags,
       max(CASE WHEN rn = 1 THEN rule END) AS top_rule
FROM r GROUP BY user_id
"""

MONITORING_KPIS_SQL = f"""
SELECT (SELECT count(DISTINCT tx_id) FROM transfers) AS n_transactions,
       (SELECT count(DISTINCT user_id) FROM transfers) AS n_users,
       (SELECT count(*) FROM ({ALL_FLAGS_SQL})) AS n_alerts,
       (SELECT count(DISTINCT user_id) FROM ({ALL_FLAGS_SQL})) AS n_users_flagged
"""

ALERTS_BY_RULE_SQL = f"""
SELECT rule,
       CASE rule WHEN 'SHARED_ADDRESS' THEN 'Shared address' WHEN 'LARGE_TRANSACTION' THEN 'Large transaction'
                 WHEN 'STRUCTURING' THEN 'Structuring' WHEN 'HIGH_VELOCITY' THEN 'High velocity'
                 WHEN 'RAPID_FIRE' THEN 'Rapid-fire' WHEN 'PASS_THROUGH' THEN 'Pass-through' ELSE rule END AS label,
       count(*) AS n_alerts
FROM ({ALL_FLAGS_SQL}) GROUP BY rule
"""

RULE_SEVERITY_SQL = f"""
SELECT rule, arg_max(severity, w) AS severity FROM ({_WEIGHTED}) GROUP BY rule
"""

TOP_RISK_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, user_id) AS INTEGER) AS position,
       user_id, risk_score, n_flags, top_rule
FROM ({RISK_SCORES_SQL}) ORDER BY risk_score DESC, user_id LIMIT 5
"""

DUPLICATE_REPORT_SQL = """
SELECT tx_id, count(*) AS n_copies, max(user_id) AS user_id, max(ingested_at) AS ingested_at
FROM transfers GROUP BY tx_id HAVING count(*) > 1
"""

LEDGER_VALIDATION_SQL = f"""
WITH t AS ({_LEDGER})
SELECT tx_id, 'null_user' AS problem FROM t WHERE user_id IS NULL
UNION ALL SELECT tx_id, 'null_time' FROM t WHERE "timestamp" IS NULL
UNION ALL SELECT tx_id, 'null_amount' FROM t WHERE amount_usd IS NULL
UNION ALL SELECT tx_id, 'non_positive_amount' FROM t WHERE amount_usd <= 0
UNION ALL SELECT tx_id, 'withdrawal_without_address' FROM t WHERE direction = 'withdrawal' AND to_address IS NULL
UNION ALL SELECT tx_id, 'deposit_with_address' FROM t WHERE direction = 'deposit' AND to_address IS NOT NULL
UNION ALL SELECT tx_id, 'address_whitespace' FROM t WHERE to_address <> trim(to_address)
UNION ALL SELECT tx_id, 'arrived_before_time' FROM t WHERE ingested_at < "timestamp"
"""

LEDGER_QUALITY_SUMMARY_SQL = f"""
WITH t AS ({_LEDGER}),
n AS (SELECT (SELECT count(*) FROM transfers) AS n_rows, count(*) AS n_transfers,
             count(*) - count(tx_id) AS tx_id, count(*) - count(user_id) AS user_id,
             count(*) - count(name) AS name, count(*) - count(direction) AS direction,
             count(*) - count(asset) AS asset, count(*) - count(amount_usd) AS amount_usd,
             count(*) - count(to_address) AS to_address, count(*) - count("timestamp") AS ts,
             count(*) - count(ingested_at) AS ingested_at FROM t)
SELECT c.column_name, n.n_rows, n.n_transfers, c.n_null, CAST(c.n_null AS DOUBLE) / n.n_transfers AS null_share
FROM n, LATERAL (VALUES ('tx_id', n.tx_id), ('user_id', n.user_id), ('name', n.name),
      ('direction', n.direction), ('asset', n.asset), ('amount_usd', n.amount_usd),
      ('to_address', n.to_address), ('timestamp', n.ts), ('ingested_at', n.ingested_at)) AS c(column_name, n_null)
"""

ORPHAN_TRANSFERS_SQL = f"""
SELECT user_id, count(*) AS n_transfers, CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(38,2)) AS total_usd,
       min("timestamp") AS first_at
FROM ({_USERS}) t WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = t.user_id)
GROUP BY user_id
"""

LATE_ARRIVALS_SQL = f"""
WITH t AS (SELECT *, epoch_us(ingested_at) - epoch_us("timestamp") AS lag FROM ({_LEDGER}) WHERE "timestamp" IS NOT NULL)
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS n_transfers,
       count(*) FILTER (WHERE lag > 86400000000) AS n_late,
       CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds,
       CAST(coalesce(sum(amount_usd) FILTER (WHERE lag > 86400000000), 0) AS DECIMAL(38,2)) AS late_usd
FROM t GROUP BY CAST("timestamp" AS DATE)
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id,
       count(*) FILTER (WHERE direction = 'deposit') AS n_deposits,
       count(*) FILTER (WHERE direction = 'withdrawal') AS n_withdrawals,
       CAST(coalesce(sum(amount_usd) FILTER (WHERE direction = 'deposit'), 0) AS DECIMAL(38,2)) AS deposit_usd,
       CAST(coalesce(sum(amount_usd) FILTER (WHERE direction = 'withdrawal'), 0) AS DECIMAL(38,2)) AS withdrawal_usd,
       min("timestamp") AS first_at, max("timestamp") AS last_at,
       count(DISTINCT asset) AS n_assets,
       count(DISTINCT to_address) FILTER (WHERE direction = 'withdrawal') AS n_addresses
FROM ({_USERS}) GROUP BY user_id
"""

FLAGGED_USER_PROFILES_SQL = f"""
SELECT s.user_id, s.risk_score, s.n_flags, s.top_rule, a.name, a.country, a.kyc_level, a.status,
       a.opened_at, a.user_id IS NOT NULL AS has_account
FROM ({RISK_SCORES_SQL}) s LEFT JOIN accounts a ON a.user_id = s.user_id
"""

ALERTS_BY_COUNTRY_SQL = f"""
SELECT a.country, count(*) AS n_alerts, count(DISTINCT f.user_id) AS n_users_flagged,
       CAST(sum(f.w) AS BIGINT) AS risk_total
FROM ({_WEIGHTED}) f LEFT JOIN accounts a ON a.user_id = f.user_id
GROUP BY a.country
"""

USER_RULE_MATRIX_SQL = f"""
WITH c AS (
  SELECT user_id,
         count(*) FILTER (WHERE rule = 'LARGE_TRANSACTION') AS n_large,
         count(*) FILTER (WHERE rule = 'STRUCTURING') AS n_structuring,
         count(*) FILTER (WHERE rule = 'RAPID_FIRE') AS n_rapid_fire,
         count(*) FILTER (WHERE rule = 'HIGH_VELOCITY') AS n_high_velocity,
         count(*) FILTER (WHERE rule = 'SHARED_ADDRESS') AS n_shared_address,
         count(*) FILTER (WHERE rule = 'PASS_THROUGH') AS n_pass_through
  FROM ({ALL_FLAGS_SQL}) GROUP BY user_id)
SELECT *, CAST((n_large > 0)::INT + (n_structuring > 0)::INT + (n_rapid_fire > 0)::INT
             + (n_high_velocity > 0)::INT + (n_shared_address > 0)::INT + (n_pass_through > 0)::INT AS INTEGER) AS n_rules
FROM c
"""

_LATEST_OUTCOME = """
SELECT user_id, label FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY reviewed_at DESC, review_id DESC) AS rn
  FROM case_reviews WHERE label IS NOT NULL) WHERE rn = 1
"""

RULE_PRECISION_SQL = f"""
WITH u AS (SELECT DISTINCT rule, user_id FROM ({ALL_FLAGS_SQL})),
j AS (SELECT u.rule, u.user_id, o.label FROM u LEFT JOIN ({_LATEST_OUTCOME}) o ON o.user_id = u.user_id)
SELECT rule, count(*) AS n_users, count(label) AS n_reviewed,
       count(*) FILTER (WHERE label = 1) AS n_confirmed,
       CASE WHEN count(label) > 0 THEN CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / count(label) END AS precision
FROM j GROUP BY rule
"""

APPROX_TOP_ADDRESSES_SQL = f"""
SELECT to_address, count(*) AS n_withdrawals_est
FROM ({_LEDGER}) WHERE direction = 'withdrawal' AND to_address IS NOT NULL
GROUP BY to_address ORDER BY count(*) DESC, to_address LIMIT 100
"""


def restricted(sql: str, condition: str) -> str:
    """``sql`` evaluated over only the transfers rows satisfying ``condition``."""
    return sql.replace("FROM transfers", f"FROM (SELECT * FROM transfers WHERE {condition}) transfers")


_AS_OF = "ingested_at <= TIMESTAMP '2026-06-15 00:00:00'"
_PREVIOUS = "ingested_at <= TIMESTAMP '2026-06-14 00:00:00'"
_ON_TIME = "\"timestamp\" IS NULL OR ingested_at <= \"timestamp\" + INTERVAL 24 HOUR"

FLAGS_AS_OF_SQL = restricted(ALL_FLAGS_SQL, _AS_OF)

ALERT_DELTA_SQL = f"""
WITH a AS (SELECT user_id, rule, list(row(severity, detail, evidence) ORDER BY severity, detail, evidence) AS l
           FROM ({restricted(ALL_FLAGS_SQL, _PREVIOUS)}) GROUP BY user_id, rule),
b AS (SELECT user_id, rule, list(row(severity, detail, evidence) ORDER BY severity, detail, evidence) AS l
      FROM ({FLAGS_AS_OF_SQL}) GROUP BY user_id, rule),
j AS (SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.rule, b.rule) AS rule,
             CASE WHEN a.l IS NULL THEN 'new' WHEN b.l IS NULL THEN 'gone'
                  WHEN a.l <> b.l THEN 'changed' END AS status
      FROM a FULL OUTER JOIN b ON a.user_id = b.user_id AND a.rule = b.rule)
SELECT * FROM j WHERE status IS NOT NULL
"""

LATE_ARRIVAL_IMPACT_SQL = f"""
WITH a AS (SELECT user_id, rule, severity, detail, evidence, count(*) AS n
           FROM ({restricted(ALL_FLAGS_SQL, _ON_TIME)}) GROUP BY ALL),
b AS (SELECT user_id, rule, severity, detail, evidence, count(*) AS n FROM ({ALL_FLAGS_SQL}) GROUP BY ALL),
j AS (SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.rule, b.rule) AS rule,
             coalesce(a.severity, b.severity) AS severity, coalesce(a.detail, b.detail) AS detail,
             coalesce(a.evidence, b.evidence) AS evidence, coalesce(a.n, 0) AS na, coalesce(b.n, 0) AS nb
      FROM a FULL OUTER JOIN b ON a.user_id = b.user_id AND a.rule = b.rule AND a.severity = b.severity
                               AND a.detail = b.detail AND a.evidence = b.evidence)
SELECT user_id, rule, severity, detail, evidence,
       CASE WHEN nb > na THEN 'added' ELSE 'removed' END AS change, CAST(abs(nb - na) AS BIGINT) AS n
FROM j WHERE na <> nb
"""

_FEED_TYPED = r"""
WITH l AS (SELECT DISTINCT * FROM transfer_feed),
p AS (SELECT *, trim(tx_id) AS t_tx, trim(user_id) AS t_user, lower(trim(direction)) AS t_dir,
             trim(amount_usd) AS t_amt, trim("timestamp") AS t_ts FROM l),
q AS (SELECT *,
        CASE WHEN regexp_full_match(t_amt, '([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?')
             THEN TRY_CAST(replace(t_amt, ',', '') AS DECIMAL(18,2)) END AS amt,
        CASE WHEN regexp_full_match(t_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             THEN CASE WHEN contains(t_ts, '.') THEN TRY_STRPTIME(replace(t_ts, 'T', ' '), '%Y-%m-%d %H:%M:%S.%f')
                       ELSE TRY_STRPTIME(replace(t_ts, 'T', ' '), '%Y-%m-%d %H:%M:%S') END END AS ts
      FROM p),
r AS (SELECT *, CASE
        WHEN t_tx IS NULL OR NOT regexp_full_match(t_tx, '[0-9]{1,18}') THEN 'bad_tx_id'
        WHEN t_user IS NULL OR NOT regexp_full_match(t_user, 'U[0-9]{10}') THEN 'bad_user_id'
        WHEN t_dir IS NULL OR t_dir NOT IN ('withdrawal', 'deposit') THEN 'bad_direction'
        WHEN amt IS NULL OR amt <= 0 THEN 'bad_amount'
        WHEN ts IS NULL THEN 'bad_timestamp' END AS reason
      FROM q)
SELECT * FROM r
"""

FEED_QUARANTINE_SQL = f"SELECT source_file, line_no, reason FROM ({_FEED_TYPED}) WHERE reason IS NOT NULL"

LEDGER_INGEST_SQL = f"""
SELECT tx_id, user_id, name, direction, asset, amount_usd, to_address, "timestamp", ingested_at FROM (
  SELECT CAST(t_tx AS BIGINT) AS tx_id, t_user AS user_id, name, t_dir AS direction, asset,
         amt AS amount_usd, to_address, CAST(ts AS TIMESTAMP) AS "timestamp", received_at AS ingested_at,
         row_number() OVER (PARTITION BY CAST(t_tx AS BIGINT)
                            ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
  FROM ({_FEED_TYPED}) WHERE reason IS NULL) WHERE rn = 1
"""

LEDGER_UPSERT_SQL = f"""
WITH u AS (
  SELECT *, 1 AS from_ledger FROM ({_LEDGER})
  UNION ALL SELECT *, 0 AS from_ledger FROM ({LEDGER_INGEST_SQL}))
SELECT tx_id, user_id, name, direction, asset, amount_usd, to_address, "timestamp", ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ingested_at DESC, from_ledger DESC) AS rn FROM u)
WHERE rn = 1
"""

ALERT_EVIDENCE_TRANSFERS_SQL = f"""
WITH t AS ({_USERS}),
w AS ({_WITHDRAWALS}),
band AS (SELECT * FROM t WHERE amount_usd >= 90000 AND amount_usd < 100000),
d AS ({DAILY_WITHDRAWAL_COUNTS_SQL}),
busy AS (SELECT user_id, min(day) AS day FROM
           (SELECT *, max(n_withdrawals) OVER (PARTITION BY user_id) AS peak FROM d)
         WHERE n_withdrawals = peak AND peak > 5 GROUP BY user_id),
pk AS (SELECT user_id, peak_at FROM ({PEAK_24H_OUTFLOW_SQL}) WHERE peak_usd >= 1000000),
e AS (SELECT DISTINCT to_address, user_id FROM t WHERE direction = 'withdrawal' AND to_address IS NOT NULL),
sh AS (SELECT to_address FROM e GROUP BY to_address HAVING count(*) >= 5),
o AS ({_DEPOSIT_OUTFLOW}),
best AS (SELECT tx_id, user_id, t0 FROM (
           SELECT *, row_number() OVER (PARTITION BY user_id
                     ORDER BY abs(CAST(sent AS DOUBLE) - CAST(amt AS DOUBLE)) / CAST(amt AS DOUBLE), t0, tx_id) AS rn
           FROM o WHERE sent >= 0.8 * amt AND sent <= 1.5 * amt) WHERE rn = 1)
SELECT user_id, 'LARGE_TRANSACTION' AS rule, tx_id, CAST(NULL AS VARCHAR) AS to_address FROM t WHERE amount_usd >= 100000
UNION ALL
SELECT user_id, 'STRUCTURING', tx_id, NULL FROM band WHERE user_id IN (SELECT user_id FROM band GROUP BY user_id HAVING count(*) >= 2)
UNION ALL
SELECT t.user_id, 'RAPID_FIRE', t.tx_id, NULL FROM t JOIN busy ON busy.user_id = t.user_id
  AND CAST(t."timestamp" AS DATE) = busy.day WHERE t.direction = 'withdrawal' AND t."timestamp" IS NOT NULL
UNION ALL
SELECT w.user_id, 'HIGH_VELOCITY', w.tx_id, NULL FROM w JOIN pk ON pk.user_id = w.user_id
  AND w.ts > pk.peak_at - INTERVAL 24 HOUR AND w.ts <= pk.peak_at
UNION ALL
SELECT t.user_id, 'SHARED_ADDRESS', t.tx_id, t.to_address FROM t JOIN sh USING (to_address) WHERE t.direction = 'withdrawal'
UNION ALL
SELECT user_id, 'PASS_THROUGH', tx_id, NULL FROM best
UNION ALL
SELECT w.user_id, 'PASS_THROUGH', w.tx_id, NULL FROM w JOIN best b ON b.user_id = w.user_id
  AND w.ts > b.t0 AND w.ts <= b.t0 + INTERVAL 24 HOUR
"""

ADDRESS_FIRST_SEEN_SQL = """
WITH f AS (SELECT to_address, user_id, min(CAST("timestamp" AS DATE)) AS first_day
           FROM transfers WHERE user_id IS NOT NULL AND direction = 'withdrawal' AND to_address IS NOT NULL
           GROUP BY ALL)
SELECT to_address, user_id, first_day,
       count(*) OVER (PARTITION BY to_address ORDER BY first_day ASC NULLS LAST) AS n_users
FROM f
"""

THRESHOLD_CALIBRATION_SQL = f"""
WITH e AS (SELECT DISTINCT to_address, user_id FROM ({_USERS}) WHERE direction = 'withdrawal' AND to_address IS NOT NULL),
n AS (SELECT to_address, count(*) AS n FROM e GROUP BY to_address),
o AS ({_DEPOSIT_OUTFLOW.replace("amount_usd >= 50000", "amount_usd >= 0")}),
x AS (
  SELECT 'LARGE_TRANSACTION' AS rule, user_id, max(amount_usd) AS v FROM ({_USERS}) GROUP BY user_id
  UNION ALL SELECT 'STRUCTURING', user_id, count(*) FROM ({_USERS})
            WHERE amount_usd >= 90000 AND amount_usd < 100000 GROUP BY user_id
  UNION ALL SELECT 'RAPID_FIRE', user_id, max(n_withdrawals) FROM ({DAILY_WITHDRAWAL_COUNTS_SQL}) GROUP BY user_id
  UNION ALL SELECT 'HIGH_VELOCITY', user_id, peak_usd FROM ({PEAK_24H_OUTFLOW_SQL})
  UNION ALL SELECT 'SHARED_ADDRESS', user_id, max(n) FROM e JOIN n USING (to_address) GROUP BY user_id
  UNION ALL SELECT 'PASS_THROUGH', user_id, max(amt) FROM o WHERE sent >= 0.8 * amt AND sent <= 1.5 * amt GROUP BY user_id),
j AS (SELECT x.*, l.label FROM x LEFT JOIN ({_LATEST_OUTCOME}) l USING (user_id) WHERE v > 0)
SELECT DISTINCT rule, CAST(v AS DECIMAL(38,2)) AS threshold, count(*) OVER w AS n_users,
       count(*) FILTER (WHERE label = 1) OVER w AS n_confirmed,
       count(*) FILTER (WHERE label = 0) OVER w AS n_cleared
FROM j WINDOW w AS (PARTITION BY rule ORDER BY v DESC)
"""
