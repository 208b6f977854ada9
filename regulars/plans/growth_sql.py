"""DuckDB reference queries that produce the expected results for the growth job tests."""

from regulars.plans.cohorts_sql import SCORED_CTES

_ACCOUNTS = f"""{SCORED_CTES}, accounts AS (
    SELECT users.*, segment, coalesce(adopted, false) AS adopted, adopted_on, n_visits
    FROM users LEFT JOIN scored USING (user_id)
)"""

_PARENTS = """
parents AS (
    SELECT user_id, invited_by_user_id AS parent FROM users
    WHERE invited_by_user_id NOT IN (0, user_id) AND invited_by_user_id IN (SELECT user_id FROM users)
)"""

SIGNUP_COHORT_ADOPTION = f"""WITH {_ACCOUNTS}, levels AS (
    SELECT *, unnest(['month_source', 'month', 'source', 'total']) AS level FROM accounts
)
SELECT level,
       if(level LIKE 'month%', coalesce(strftime(creation_time, '%Y-%m'), 'unknown'), 'all') AS signup_month,
       if(level LIKE '%source', coalesce(creation_source, 'unknown'), 'all') AS source,
       count(*) AS n_users, count(*) FILTER (adopted) AS n_adopted,
       count(*) FILTER (segment = 'sporadic') AS n_sporadic, count(*) FILTER (segment = 'low') AS n_low,
       count(*) FILTER (segment IS NULL) AS n_never, 100 * n_adopted / n_users AS adoption_percent
FROM levels GROUP BY level, signup_month, source"""

ADOPTION_CURVE = f"""WITH {_ACCOUNTS}, durations AS (
    SELECT coalesce(invited_by_user_id, 0) <> 0 AS invited, adopted,
           greatest(coalesce(adopted_on, (SELECT max(ts)::DATE FROM engagement)) - creation_time::DATE, 0)::INT
               AS age_days
    FROM accounts WHERE creation_time IS NOT NULL
), events AS (
    SELECT invited, age_days,
           (SELECT count(*) FROM durations older
            WHERE older.invited = d.invited AND older.age_days >= d.age_days) AS n_at_risk,
           count(*) AS n_adopted
    FROM durations d WHERE adopted GROUP BY invited, age_days
)
SELECT *, 1 - product(1 - n_adopted / n_at_risk) OVER (PARTITION BY invited ORDER BY age_days)
              AS adopted_share
FROM events"""

ORG_ADOPTION = f"""WITH {_ACCOUNTS}
SELECT org_id, count(*) AS n_users, count(segment) AS n_logged, count(*) FILTER (adopted) AS n_adopted,
       100 * n_adopted / n_users AS adoption_percent, coalesce(sum(n_visits), 0)::BIGINT AS n_visits,
       min(adopted_on) AS first_adopted_on,
       first(user_id ORDER BY adopted_on, user_id) FILTER (adopted) AS first_adopter_id
FROM accounts WHERE org_id IS NOT NULL GROUP BY org_id"""

ORG_PEER_FEATURES = f"""WITH {_ACCOUNTS}
SELECT a.user_id, a.org_id, count(peer.user_id) AS n_peers,
       count(*) FILTER (peer.adopted_on < a.creation_time::DATE) AS n_adopted_peers,
       100 * n_adopted_peers / nullif(n_peers, 0) AS peer_adoption_percent
FROM accounts a
LEFT JOIN accounts peer ON peer.org_id = a.org_id AND peer.creation_time::DATE < a.creation_time::DATE
WHERE a.org_id IS NOT NULL AND a.creation_time IS NOT NULL GROUP BY a.user_id, a.org_id"""

REPEAT_INVITERS = f"""WITH {_ACCOUNTS}, invitees AS (
    SELECT segment, invited_by_user_id AS inviter, count(*) OVER (PARTITION BY segment, inviter) AS n
    FROM accounts WHERE segment IS NOT NULL AND invited_by_user_id <> 0
)
SELECT segment, count(*) AS n_invitees, count(DISTINCT inviter) AS n_inviters,
       count(DISTINCT inviter) FILTER (n > 1) AS n_repeat_inviters, count(*) FILTER (n > 1) AS n_from_repeat,
       max(n) AS max_invitees
FROM invitees GROUP BY segment"""

INVITER_SEGMENT_EFFECT = f"""WITH {_ACCOUNTS}
SELECT CASE WHEN coalesce(a.invited_by_user_id, 0) = 0 THEN 'not_invited'
            WHEN a.invited_by_user_id = a.user_id THEN 'self'
            WHEN inviter.user_id IS NULL THEN 'unknown'
            ELSE coalesce(inviter.segment, 'none') END AS inviter_status,
       count(*) AS n_users, count(*) FILTER (a.adopted) AS n_adopted,
       100 * n_adopted / n_users AS adoption_percent
FROM accounts a LEFT JOIN accounts inviter ON inviter.user_id = a.invited_by_user_id GROUP BY inviter_status"""

INVITE_ROOTS = f"""WITH RECURSIVE {_PARENTS}, rooted AS (
    SELECT user_id, user_id AS root_id, 0 AS depth, creation_source AS root_source
    FROM users ANTI JOIN parents USING (user_id)
    UNION ALL
    SELECT parents.user_id, root_id, depth + 1, root_source FROM rooted JOIN parents ON parent = rooted.user_id
)
SELECT user_id, root_id, depth, root_source, root_id IS NULL AS endless
FROM users LEFT JOIN rooted USING (user_id)"""

INVITE_DOWNSTREAM_ADOPTION = f"""WITH RECURSIVE {_ACCOUNTS}, {_PARENTS}, below AS (
    SELECT parent AS ancestor, user_id, 1 AS steps FROM parents
    UNION ALL
    SELECT ancestor, parents.user_id, steps + 1 FROM below JOIN parents ON parent = below.user_id
    WHERE parents.user_id <> ancestor
)
SELECT ancestor AS user_id, count(*) FILTER (steps = 1) AS n_direct, count(*) AS n_descendants,
       count(*) FILTER (adopted) AS n_adopted, max(steps) AS generations
FROM below JOIN accounts USING (user_id) GROUP BY ancestor"""

ORG_INVITE_COMPONENTS = """
WITH RECURSIVE invitations AS (
    SELECT invitee.org_id AS a, inviter.org_id AS b
    FROM users invitee JOIN users inviter ON nullif(invitee.invited_by_user_id, 0) = inviter.user_id
    WHERE invitee.org_id <> inviter.org_id
), links AS (
    SELECT DISTINCT * FROM (SELECT a, b FROM invitations UNION ALL SELECT b, a FROM invitations)
), sizes AS (
    SELECT org_id AS other, count(*) AS n FROM users WHERE org_id IS NOT NULL GROUP BY org_id
), reached AS (
    SELECT other AS org_id, other FROM sizes
    UNION
    SELECT org_id, b FROM reached JOIN links ON a = other
)
SELECT org_id, min(other) AS component_id, count(*) AS n_orgs, sum(n)::BIGINT AS n_users
FROM reached JOIN sizes USING (other) GROUP BY org_id"""
