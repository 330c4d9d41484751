"""Reference SQL for reports and audits, written independently for DuckDB.

Each statement builds on the lifecycle CTEs and states one report in plain
relational form; tests compare the DataFrame operators with them.
"""

from ledgerloom.operators.lifecycle_sql import LIFECYCLE_CTES

BREAKAGE_BY_COHORT_SQL = LIFECYCLE_CTES + """
SELECT cohort_month,
       CAST(max(cohort_issued_amount) AS DECIMAL(14, 2)) AS cohort_issued_amount,
       CAST(sum(breakage_amount) AS DECIMAL(38, 2)) AS breakage_amount
FROM cohort_mart GROUP BY cohort_month
"""

REDEMPTION_VELOCITY_SQL = LIFECYCLE_CTES + """
SELECT activity_month, CAST(sum(redeemed_amount_this_month) AS DECIMAL(38, 2)) AS redeemed_this_month
FROM cohort_mart GROUP BY activity_month
"""

CONTROL_TOTALS_SQL = LIFECYCLE_CTES + """
SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST(coalesce(sum(CASE WHEN months_since_issuance = 0 THEN cohort_issued_amount END), 0)
            AS DECIMAL(38, 2)) AS total_issued,
       CAST(coalesce(sum(breakage_amount), 0) AS DECIMAL(38, 2)) AS total_breakage
FROM cohort_mart
"""

BREAKAGE_TREND_SQL = LIFECYCLE_CTES + """
SELECT cohort_month, CAST(sum(breakage_amount) AS DECIMAL(38, 2)) AS breakage_amount
FROM cohort_mart GROUP BY cohort_month
"""

BREAKAGE_BY_RECOGNITION_MONTH_SQL = LIFECYCLE_CTES + """
SELECT activity_month, CAST(sum(breakage_amount) AS DECIMAL(38, 2)) AS breakage_amount,
       CAST(count(DISTINCT cohort_month) AS BIGINT) AS cohorts
FROM cohort_mart WHERE months_since_issuance = 23 GROUP BY activity_month
"""

LIABILITY_BY_ACTIVITY_MONTH_SQL = LIFECYCLE_CTES + """
SELECT activity_month,
       CAST(coalesce(sum(CASE WHEN months_since_issuance < 23 THEN remaining_balance END), 0)
            AS DECIMAL(38, 2)) AS outstanding,
       CAST(coalesce(sum(CASE WHEN months_since_issuance < 23 THEN cards_issued_in_cohort END), 0)
            AS BIGINT) AS cards
FROM cohort_mart GROUP BY activity_month
"""

CURRENCY_BREAKDOWN_SQL = LIFECYCLE_CTES + """
SELECT currency, CAST(coalesce(sum(issued_amount), 0) AS DECIMAL(38, 2)) AS issued_amount
FROM current_cards WHERE status = 'ACTIVE' AND currency IS NOT NULL GROUP BY currency
"""

ISSUANCE_VOLUME_BY_MONTH_SQL = LIFECYCLE_CTES + """
SELECT CAST(date_trunc('month', issuance_date) AS DATE) AS issue_month, currency,
       CAST(count(*) AS BIGINT) AS cards,
       CAST(sum(issued_amount) AS DECIMAL(38, 2)) AS issued_amount,
       CAST(count(*) FILTER (WHERE status = 'VOIDED') AS BIGINT) AS voided_cards
FROM current_cards WHERE issuance_date IS NOT NULL GROUP BY 1, 2
"""

AUDIT_STATUS_VALUES_SQL = LIFECYCLE_CTES + """
SELECT status, CAST(count(*) AS BIGINT) AS cards,
       CAST(sum(issued_amount) AS DECIMAL(38, 2)) AS issued_amount,
       coalesce(status = 'ACTIVE', false) AS in_mart
FROM current_cards GROUP BY status
"""

AUDIT_DUPLICATE_CARDS_SQL = """
SELECT card_id, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT (card_id, customer_id, issuance_date, issued_amount, currency, status))
            AS BIGINT) AS versions,
       count(DISTINCT (card_id, customer_id, issuance_date, issued_amount, currency, status)) > 1
           AS conflicting
FROM card_issuance GROUP BY card_id HAVING count(*) > 1
"""

AUDIT_FOREIGN_KEY_SQL = """
SELECT redemption_id, card_id, CAST(count(*) AS BIGINT) AS rows
FROM card_redemption r
WHERE card_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM card_issuance i WHERE i.card_id = r.card_id)
GROUP BY redemption_id, card_id
"""

CUSTOMER_ROLLUP_SQL = LIFECYCLE_CTES + """
, latest AS (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY months_since_issuance DESC) AS rn,
           sum(breakage_amount) OVER (PARTITION BY card_id) AS card_breakage
    FROM card_balances
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS cards,
       CAST(sum(issued_amount) AS DECIMAL(38, 2)) AS issued,
       CAST(sum(cumulative_redeemed) AS DECIMAL(38, 2)) AS redeemed,
       CAST(sum(card_breakage) AS DECIMAL(38, 2)) AS breakage
FROM latest WHERE rn = 1 GROUP BY customer_id
"""

CLAMP_EXCEPTIONS_SQL = LIFECYCLE_CTES + """
SELECT card_id, months_since_issuance, activity_month, running, issued_amount, cumulative_redeemed,
       CASE WHEN running < 0 THEN 'floor' ELSE 'cap' END AS clamp
FROM card_balances WHERE running < 0 OR running > issued_amount
"""

# 100 * a / b rounded half away from zero to 2 places, formed in whole cents with integer
# division so DuckDB never rounds through a double.
_PCT = """(sign({a}) * sign({b}) *
    ((20000 * abs(CAST({a} * 100 AS HUGEINT)) + abs(CAST({b} * 100 AS HUGEINT)))
     // nullif(2 * abs(CAST({b} * 100 AS HUGEINT)), 0)) / 100.0)"""

LIFECYCLE_SUMMARY_SQL = LIFECYCLE_CTES + """
, totals AS (
    SELECT CAST(sum(cohort_issued_amount) FILTER (WHERE months_since_issuance = 0) AS DECIMAL(38, 2))
               AS total_issued,
           CAST(sum(breakage_amount) AS DECIMAL(38, 2)) AS total_breakage
    FROM cohort_mart
)
SELECT total_issued, total_breakage, CAST(""" + _PCT.format(a="total_breakage", b="total_issued") + """
       AS DOUBLE) AS breakage_rate_pct
FROM totals
"""

SLOWEST_COHORTS_SQL = LIFECYCLE_CTES + """
SELECT cohort_month, CAST(""" + _PCT.format(a="cumulative_redeemed_amount", b="cohort_issued_amount") + """
       AS DOUBLE) AS pct_redeemed_by_month_6
FROM cohort_mart WHERE months_since_issuance = 6
ORDER BY pct_redeemed_by_month_6 ASC NULLS LAST, cohort_month
LIMIT 10
"""

WEIGHTED_REDEMPTION_CURVE_SQL = LIFECYCLE_CTES + """
SELECT months_since_issuance,
       CAST(sum(cumulative_redeemed_amount) AS DOUBLE)
           / nullif(CAST(sum(cohort_issued_amount) AS DOUBLE), 0) AS redemption_rate
FROM cohort_mart GROUP BY months_since_issuance
"""

BI_MEASURES_SQL = LIFECYCLE_CTES + """
SELECT cohort_month,
       CAST(sum(cumulative_redeemed_amount) AS DOUBLE)
           / nullif(CAST(sum(cohort_issued_amount) AS DOUBLE), 0) AS redemption_rate,
       CAST(sum(breakage_amount) AS DOUBLE)
           / nullif(CAST(sum(cohort_issued_amount) AS DOUBLE), 0) AS breakage_rate,
       CAST(sum(redeemed_amount_this_month) AS DECIMAL(38, 2)) AS redeemed_this_month
FROM cohort_mart GROUP BY cohort_month
"""

BI_MEASURES_UNSLICED_SQL = LIFECYCLE_CTES + """
SELECT CAST(sum(cumulative_redeemed_amount) AS DOUBLE)
           / nullif(CAST(sum(cohort_issued_amount) AS DOUBLE), 0) AS redemption_rate,
       CAST(sum(breakage_amount) AS DOUBLE)
           / nullif(CAST(sum(cohort_issued_amount) AS DOUBLE), 0) AS breakage_rate,
       CAST(sum(redeemed_amount_this_month) AS DECIMAL(38, 2)) AS redeemed_this_month
FROM cohort_mart
"""

KPI_SUMMARY_SQL = LIFECYCLE_CTES + """
, per_cohort AS (
    SELECT cohort_month,
           sum(cohort_issued_amount) FILTER (WHERE months_since_issuance = 0) AS issued,
           arg_max(cumulative_redeemed_amount, activity_month) AS redeemed,
           sum(breakage_amount) AS breakage
    FROM cohort_mart GROUP BY cohort_month
), totals AS (
    SELECT CAST(sum(issued) AS DECIMAL(38, 2)) AS total_issued,
           CAST(sum(redeemed) AS DECIMAL(38, 2)) AS total_redeemed,
           CAST(sum(breakage) AS DECIMAL(38, 2)) AS total_breakage
    FROM per_cohort
)
SELECT total_issued, total_redeemed, total_breakage,
       CAST(total_breakage AS DOUBLE) / nullif(CAST(total_issued AS DOUBLE), 0) * 100 AS breakage_rate,
       (SELECT CAST(count(*) AS BIGINT) FROM current_cards WHERE status = 'ACTIVE') AS active_cards
FROM totals
"""

COHORT_MART_BY_CURRENCY_SQL = LIFECYCLE_CTES + """
SELECT a.currency, b.cohort_month, b.activity_month,
       CAST(min(b.months_since_issuance) AS SMALLINT) AS months_since_issuance,
       CAST(count(*) AS INTEGER) AS cards_issued_in_cohort,
       CAST(sum(b.issued_amount) AS DECIMAL(14, 2)) AS cohort_issued_amount,
       CAST(sum(b.month_redeemed) AS DECIMAL(14, 2)) AS redeemed_amount_this_month,
       CAST(sum(b.cumulative_redeemed) AS DECIMAL(14, 2)) AS cumulative_redeemed_amount,
       CAST(sum(b.remaining_balance) AS DECIMAL(14, 2)) AS remaining_balance,
       bool_or(b.is_expiration_month) AS is_expired,
       CAST(sum(b.breakage_amount) AS DECIMAL(14, 2)) AS breakage_amount
FROM card_balances b JOIN active_cards a ON a.card_id = b.card_id
GROUP BY a.currency, b.cohort_month, b.activity_month
"""

CARD_LATEST_BALANCE_SQL = LIFECYCLE_CTES + """
SELECT card_id, customer_id, cohort_month, issued_amount, activity_month AS last_activity_month,
       months_since_issuance, cumulative_redeemed, remaining_balance,
       months_since_issuance = 23 AS is_expired
FROM (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY months_since_issuance DESC) AS rn
    FROM card_balances
) WHERE rn = 1
"""

UPCOMING_BREAKAGE_SCHEDULE_SQL = LIFECYCLE_CTES + """
SELECT cohort_month, CAST(cohort_month + INTERVAL 23 MONTH AS DATE) AS expiry_month,
       months_since_issuance AS age_now, remaining_balance AS open_balance
FROM (
    SELECT *, row_number() OVER (PARTITION BY cohort_month ORDER BY months_since_issuance DESC) AS rn
    FROM cohort_mart
) WHERE rn = 1 AND months_since_issuance < 23
"""

_REASONED_SQL = """
, reasoned AS (
    SELECT r.*, c.cohort_month,
           (year(r.redemption_date) - year(c.cohort_month)) * 12
               + (month(r.redemption_date) - month(c.cohort_month)) AS age,
           CASE WHEN r.card_id NOT IN (SELECT card_id FROM current_cards) THEN 'no_card'
                WHEN c.card_id IS NULL THEN 'inactive_card'
                WHEN (year(r.redemption_date) - year(c.cohort_month)) * 12
                     + (month(r.redemption_date) - month(c.cohort_month)) < 0 THEN 'before_cohort'
                WHEN (year(r.redemption_date) - year(c.cohort_month)) * 12
                     + (month(r.redemption_date) - month(c.cohort_month)) > 23 THEN 'after_expiry'
                ELSE 'counted' END AS reason
    FROM clean_redemptions r LEFT JOIN active_cards c ON c.card_id = r.card_id
)
"""

LEDGER_TO_MART_RECONCILIATION_SQL = LIFECYCLE_CTES + _REASONED_SQL + """
SELECT reason, CAST(count(*) AS BIGINT) AS rows, CAST(sum(redemption_amount) AS DECIMAL(38, 2)) AS amount
FROM reasoned GROUP BY reason
"""

UNATTRIBUTED_REDEMPTIONS_SQL = LIFECYCLE_CTES + _REASONED_SQL + """
SELECT redemption_id, card_id, redemption_date, redemption_amount, reason,
       CAST(CASE WHEN reason IN ('before_cohort', 'after_expiry') THEN age END AS INTEGER) AS age
FROM reasoned WHERE reason <> 'counted'
"""

TIME_TO_FIRST_REDEMPTION_SQL = LIFECYCLE_CTES + """
, firsts AS (
    SELECT c.card_id, c.cohort_month,
           min((year(r.redemption_date) - year(c.cohort_month)) * 12
               + (month(r.redemption_date) - month(c.cohort_month)))
               FILTER (WHERE r.redemption_amount > 0
                       AND (year(r.redemption_date) - year(c.cohort_month)) * 12
                           + (month(r.redemption_date) - month(c.cohort_month)) BETWEEN 0 AND 23)
               AS first_age
    FROM active_cards c LEFT JOIN clean_redemptions r ON r.card_id = c.card_id
    GROUP BY c.card_id, c.cohort_month
)
SELECT cohort_month, CAST(first_age AS SMALLINT) AS first_age, CAST(count(*) AS BIGINT) AS cards
FROM firsts GROUP BY cohort_month, first_age
"""

AUDIT_NOT_NULL_SQL = """
SELECT 'card_issuance' AS table_name, c AS column_name, CAST(n AS BIGINT) AS null_rows
FROM (SELECT count(*) FILTER (WHERE card_id IS NULL) AS card_id,
             count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
             count(*) FILTER (WHERE issuance_date IS NULL) AS issuance_date,
             count(*) FILTER (WHERE issued_amount IS NULL) AS issued_amount,
             count(*) FILTER (WHERE currency IS NULL) AS currency,
             count(*) FILTER (WHERE status IS NULL) AS status
      FROM card_issuance) UNPIVOT (n FOR c IN (card_id, customer_id, issuance_date, issued_amount, currency, status))
UNION ALL
SELECT 'card_redemption', c, CAST(n AS BIGINT)
FROM (SELECT count(*) FILTER (WHERE redemption_id IS NULL) AS redemption_id,
             count(*) FILTER (WHERE card_id IS NULL) AS card_id,
             count(*) FILTER (WHERE redemption_date IS NULL) AS redemption_date,
             count(*) FILTER (WHERE redemption_amount IS NULL) AS redemption_amount
      FROM card_redemption) UNPIVOT (n FOR c IN (redemption_id, card_id, redemption_date, redemption_amount))
"""

AUDIT_LENGTHS_SQL = """
WITH cells AS (
    SELECT 'card_issuance' AS table_name, 'card_id' AS column_name, card_id AS value, 20 AS lim FROM card_issuance
    UNION ALL SELECT 'card_issuance', 'customer_id', customer_id, 20 FROM card_issuance
    UNION ALL SELECT 'card_issuance', 'currency', currency, 3 FROM card_issuance
    UNION ALL SELECT 'card_issuance', 'status', status, 10 FROM card_issuance
    UNION ALL SELECT 'card_redemption', 'redemption_id', redemption_id, 30 FROM card_redemption
    UNION ALL SELECT 'card_redemption', 'card_id', card_id, 20 FROM card_redemption
)
SELECT table_name, column_name, value, CAST(length(value) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS rows
FROM cells WHERE length(value) > lim GROUP BY table_name, column_name, value
"""

AUDIT_DUPLICATE_REDEMPTIONS_SQL = """
SELECT redemption_id, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT (redemption_id, card_id, redemption_date, redemption_amount)) AS BIGINT) AS versions,
       count(DISTINCT (redemption_id, card_id, redemption_date, redemption_amount)) > 1 AS conflicting
FROM card_redemption GROUP BY redemption_id HAVING count(*) > 1
"""

TOP_BREAKAGE_CUSTOMERS_SQL = LIFECYCLE_CTES + """
, latest AS (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY months_since_issuance DESC) AS rn,
           sum(breakage_amount) OVER (PARTITION BY card_id) AS card_breakage
    FROM card_balances
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS cards,
       CAST(sum(card_breakage) AS DECIMAL(38, 2)) AS breakage
FROM latest WHERE rn = 1 AND customer_id IS NOT NULL
GROUP BY customer_id
ORDER BY breakage DESC, customer_id
LIMIT 10
"""

REDEMPTION_CURVE_SQL = LIFECYCLE_CTES + """
SELECT months_since_issuance,
       CAST(round(avg(CAST(cumulative_redeemed_amount AS DECIMAL(38, 10)) * 100
                      / nullif(cohort_issued_amount, 0)), 2) AS DOUBLE) AS avg_pct_redeemed
FROM cohort_mart GROUP BY months_since_issuance
"""


def _triangle_sql(ages: int) -> str:
    cells = ",\n".join(
        f"       CAST(sum(cumulative_redeemed_amount) FILTER (WHERE months_since_issuance = {a}) AS DOUBLE)"
        f" / nullif(issued0, 0) * 100 AS m{a}"
        for a in range(ages)
    )
    return (
        LIFECYCLE_CTES
        + """
, issued AS (
    SELECT cohort_month,
           CAST(sum(cohort_issued_amount) FILTER (WHERE months_since_issuance = 0) AS DOUBLE) AS issued0
    FROM cohort_mart GROUP BY cohort_month
)
SELECT m.cohort_month,
"""
        + cells
        + """
FROM cohort_mart m JOIN issued i USING (cohort_month)
GROUP BY m.cohort_month, i.issued0
"""
    )


COHORT_MATRIX_FULL_SQL = _triangle_sql(24)

COHORT_MATRIX_SQL = (
    "SELECT strftime(cohort_month, '%Y-%m') AS cohort, * EXCLUDE (cohort_month) FROM ("
    + _triangle_sql(13)
    + ") ORDER BY cohort_month DESC LIMIT 14"
)

LIABILITY_ROLLFORWARD_SQL = LIFECYCLE_CTES + """
, states AS (
    SELECT b.*, a.currency, b.cumulative_redeemed - ifnull(p.cumulative_redeemed, 0) AS used_now
    FROM card_balances b JOIN active_cards a USING (card_id)
    LEFT JOIN card_balances p
           ON p.card_id = b.card_id AND p.months_since_issuance = b.months_since_issuance - 1
),
months AS (
    SELECT currency, activity_month,
           sum(if(months_since_issuance = 0, issued_amount, 0)) AS issued, sum(month_redeemed) AS redeemed,
           sum(used_now) - sum(month_redeemed) AS adjustment, sum(breakage_amount) AS breakage,
           sum(if(months_since_issuance < 23, remaining_balance, 0)) AS closing
    FROM states GROUP BY ALL
)
SELECT m.currency, m.activity_month, ifnull(p.closing, 0) AS opening_balance,
       m.issued, m.redeemed, m.adjustment, m.breakage, m.closing AS closing_balance
FROM months m LEFT JOIN months p
  ON p.currency IS NOT DISTINCT FROM m.currency AND p.activity_month + INTERVAL 1 MONTH = m.activity_month
"""

BUYER_RETENTION_SQL = LIFECYCLE_CTES + """
, starts AS (
    SELECT customer_id, min(cohort_month) AS first_month FROM active_cards
    WHERE customer_id IS NOT NULL GROUP BY customer_id
),
starters AS (SELECT first_month, count(*) AS n FROM starts GROUP BY first_month)
SELECT first_month, CAST(datediff('month', first_month, cohort_month) AS INTEGER) AS months_since_first,
       count(DISTINCT customer_id) AS buyers, count(*) AS cards, sum(issued_amount) AS issued_amount,
       count(DISTINCT customer_id) / any_value(n) AS retention_rate
FROM active_cards JOIN starts USING (customer_id) JOIN starters USING (first_month)
GROUP BY first_month, cohort_month
"""

BREAKAGE_PROPENSITY_CALIBRATION_SQL = LIFECYCLE_CTES + """
, cutoff AS (SELECT CAST(max_month - INTERVAL 12 MONTH AS DATE) AS day FROM horizon),
last_spends AS (
    SELECT card_ages.card_id, card_ages.age, max(spends.age) AS last_spend
    FROM card_ages JOIN spends USING (card_id)
    WHERE amount > 0 AND spends.age BETWEEN 0 AND card_ages.age GROUP BY ALL
),
conditions AS (
    SELECT c.card_id, c.age, c.month,
           CASE WHEN issued_amount <= 0 THEN -1 ELSE CAST(1000 * used AS BIGINT) // CAST(100 * issued_amount AS BIGINT) END AS share,
           CASE WHEN last_spend IS NULL THEN -1 ELSE least(6, c.age - last_spend) END AS idle
    FROM card_states c LEFT JOIN last_spends l ON l.card_id = c.card_id AND l.age = c.age
),
outcomes AS (
    SELECT card_id, activity_month <= (SELECT day FROM cutoff) AS known, CAST(breakage_amount > 0 AS INTEGER) AS lapsed
    FROM card_balances WHERE months_since_issuance = 23
),
taught AS (SELECT age, share, idle, lapsed FROM conditions JOIN outcomes USING (card_id) WHERE known AND age < 23),
fine AS (SELECT age, share, idle, avg(lapsed) AS rate FROM taught GROUP BY ALL),
coarse AS (SELECT age, avg(lapsed) AS rate FROM taught GROUP BY ALL),
scores AS (
    SELECT card_id, lapsed, ifnull(fine.rate, coarse.rate) AS score
    FROM conditions JOIN outcomes USING (card_id) JOIN coarse USING (age) LEFT JOIN fine USING (age, share, idle)
    WHERE NOT known AND month = (SELECT day FROM cutoff)
),
tenths AS (SELECT *, CAST(ntile(10) OVER (ORDER BY score, card_id) AS INTEGER) AS decile FROM scores)
SELECT decile, count(*) AS cards, avg(score) AS predicted_rate, sum(lapsed) AS lapsed, avg(lapsed) AS observed_rate
FROM tenths GROUP BY decile
"""
