"""DuckDB reference queries that produce the expected results for the feature job tests."""

from regulars.plans.sessions_sql import VISIT_STATS

ASCII_CASES = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

USER_FEATURES = f"""
SELECT user_id,
       coalesce(opted_in_to_mailing_list, 0) AS opted_in_to_mailing_list,
       coalesce(enabled_for_marketing_drip, 0) AS enabled_for_marketing_drip,
       (coalesce(invited_by_user_id, 0) <> 0)::INT AS invited_by_user_id,
       coalesce(floor(
           (nullif(last_session_creation_time, 0)::HUGEINT * 1000000 - coalesce(epoch_us(creation_time), 0))
           / 86400e6
       ), 0)::BIGINT AS usage_tenure,
       (creation_source IS NOT DISTINCT FROM 'GUEST_INVITE')::INT AS creation_source_GUEST_INVITE,
       (creation_source IS NOT DISTINCT FROM 'ORG_INVITE')::INT AS creation_source_ORG_INVITE,
       (creation_source IS NOT DISTINCT FROM 'PERSONAL_PROJECTS')::INT AS creation_source_PERSONAL_PROJECTS,
       (creation_source IS NOT DISTINCT FROM 'SIGNUP')::INT AS creation_source_SIGNUP,
       (creation_source IS NOT DISTINCT FROM 'SIGNUP_GOOGLE_AUTH')::INT AS creation_source_SIGNUP_GOOGLE_AUTH,
       CASE WHEN n_visits > 1 THEN mean_gap_hours ELSE 999 END AS intersession_mu,
       coalesce(n_visits, 0) AS n_visits
FROM users LEFT JOIN ({VISIT_STATS}) USING (user_id)"""

EARLY_FEATURES = """
WITH accounts AS (
    SELECT user_id, creation_time::DATE AS signup_date FROM users
    WHERE (SELECT max(ts)::DATE FROM engagement) - creation_time::DATE >= 103
), ages AS (
    SELECT user_id, ts::DATE - signup_date AS age, sum(visited) AS visits
    FROM engagement JOIN accounts USING (user_id) WHERE visited > 0 GROUP BY ALL
), later_adopters AS (
    SELECT user_id FROM ages WHERE age BETWEEN 14 AND 103
    QUALIFY count(*) OVER (PARTITION BY user_id ORDER BY age RANGE 7 PRECEDING) >= 3
)
SELECT user_id, signup_date, coalesce(sum(visits), 0)::BIGINT AS early_visits, count(age)::INT AS early_days,
       coalesce(max(age), -1)::INT AS last_early_age,
       (user_id IN (SELECT user_id FROM later_adopters))::INT AS label
FROM accounts LEFT JOIN (SELECT * FROM ages WHERE age BETWEEN 0 AND 13) USING (user_id)
GROUP BY user_id, signup_date"""

ONE_HOT_SOURCES = """
WITH categories AS (
    SELECT category, (row_number() OVER (ORDER BY category))::INT AS position
    FROM (SELECT DISTINCT creation_source AS category FROM users WHERE creation_source IS NOT NULL)
), cells AS (
    SELECT *, unnest(generate_series(1, (SELECT count(*) FROM categories)))::INT AS position FROM users
)
SELECT user_id, position, 'creation_source_' || category AS feature,
       (creation_source IS NOT DISTINCT FROM category)::INT AS flag
FROM cells JOIN categories USING (position)"""

CUSTOM_FEATURE_STEPS = f"""
WITH domains AS (
    SELECT user_id, org_id,
           nullif(translate(trim(regexp_extract(email, '@([^@]*)$', 1), ' '), {ASCII_CASES}), '')
               AS email_domain
    FROM users
)
SELECT user_id, email_domain, count(email_domain) OVER (PARTITION BY email_domain) AS domain_users,
       count(org_id) OVER (PARTITION BY org_id) AS org_users
FROM domains"""

INPUT_AUDIT = """
WITH of_users AS (
    SELECT 'users' AS table_name, count(*) AS n_rows,
           count(*) FILTER (creation_time IS NULL) AS null_creation_time,
           count(*) FILTER (coalesce(creation_source, '') NOT IN (
               'GUEST_INVITE', 'ORG_INVITE', 'PERSONAL_PROJECTS', 'SIGNUP', 'SIGNUP_GOOGLE_AUTH'
           )) AS unknown_source,
           count(*) FILTER (
               (opted_in_to_mailing_list IN (0, 1) AND enabled_for_marketing_drip IN (0, 1)) IS NOT TRUE
           ) AS odd_flag,
           count(*) FILTER (
               nullif(last_session_creation_time, 0)::HUGEINT * 1000000 < epoch_us(creation_time)
           ) AS negative_tenure,
           count(*) FILTER (nullif(invited_by_user_id, 0) = user_id) AS self_invited,
           count(*) FILTER (nullif(invited_by_user_id, 0) NOT IN (SELECT user_id FROM users))
               AS unknown_inviter
    FROM users
), of_sessions AS (
    SELECT 'engagement' AS table_name, count(*) AS n_rows,
           count(*) FILTER (e.user_id IS NULL) AS null_user,
           count(e.user_id) FILTER (u.user_id IS NULL) AS unknown_user,
           count(*) FILTER (visited IS DISTINCT FROM 1) AS odd_visited,
           count(*) FILTER (ts < creation_time) AS before_signup,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM engagement)) AS repeated_row
    FROM engagement e LEFT JOIN users u ON e.user_id = u.user_id
)
SELECT check_name, table_name, n_failed, n_rows
FROM (UNPIVOT of_users ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME check_name VALUE n_failed)
UNION ALL
SELECT check_name, table_name, n_failed, n_rows
FROM (UNPIVOT of_sessions ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME check_name VALUE n_failed)"""

LAST_SESSION_MISMATCHES = """
WITH both_values AS (
    SELECT coalesce(u.user_id, e.user_id) AS user_id, u.user_id IS NULL AS no_account,
           nullif(last_session_creation_time, 0) AS recorded_epoch, logged_epoch
    FROM users u FULL JOIN (
        SELECT user_id, floor(epoch(max(ts)))::BIGINT AS logged_epoch
        FROM engagement WHERE user_id IS NOT NULL GROUP BY user_id
    ) e ON u.user_id = e.user_id
)
SELECT user_id,
       CASE WHEN no_account THEN 'no_account' WHEN recorded_epoch IS NULL THEN 'not_recorded'
            WHEN logged_epoch IS NULL THEN 'not_logged'
            WHEN recorded_epoch < logged_epoch THEN 'record_behind' ELSE 'record_ahead' END AS issue,
       recorded_epoch, logged_epoch
FROM both_values WHERE recorded_epoch IS DISTINCT FROM logged_epoch"""
